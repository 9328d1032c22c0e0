"""Fuzz JSON parsing against Python's json module, using valid and deliberately corrupted input."""

import json
import random

from showtally.functions.json_values import (
    get_string_array_field,
    get_string_field,
    with_json_object,
)
from tests.support import make_df, tuples

JSON_SCALARS = [
    *(
        "null",
        "true",
        "0",
        "-0",
        "0.001",
        "-0.0",
        "1e999",
        "1E-400",
        "0." + "0" * 50 + "1",
    ),
    *("9" * 19, "9" * 38, "9" * 60, "9" * 30 + ".5", "0." + "9" * 37),
    *('""', '"a"', '"7"', '"[]"', '"}{"', r'"\"\\\/\n"', r'"\u0000"', r'"😀"', '"é"'),
]


def random_value(rng: random.Random, depth: int = 0) -> str:
    type_selector = rng.random() * (depth < 3)
    if type_selector < 0.5:
        return rng.choice(JSON_SCALARS)
    if type_selector < 0.8:
        return f"[{','.join(random_value(rng, depth + 1) for _ in range(rng.randrange(4)))}]"
    return random_object(rng, depth + 1)


def random_object(rng: random.Random, depth: int = 0) -> str:
    keys = rng.choices(['"a"', '"a"', '"A"', r'"a"', '""', '"b"'], k=rng.randrange(5))
    return "{" + ", ".join(f"{key}:{random_value(rng, depth)}" for key in keys) + "}"


def corrupt(rng: random.Random, text: str) -> str:
    pos = rng.randrange(len(text))
    return (
        text[:pos]
        + rng.choice(["", *"{}[],:\"'\\ \n\x0c\xa00.e+-/#x"])
        + text[pos + 1 :]
    )


def parse_json_in_python(text: str) -> tuple:
    try:
        value = json.loads(text[text.index("{") : text.rindex("}") + 1]).get("a")
    except ValueError:
        return False, None, None

    def str_or_none(item):
        return item if isinstance(item, str) else None

    return (
        True,
        str_or_none(value),
        list(map(str_or_none, value)) if isinstance(value, list) else None,
    )


def test_parses_valid_objects_exceeding_parser_limits(spark):
    validity_by_value = {
        "[" * 1100 + "]" * 1100: True,
        '{"b":' * 50_000 + '"}]\\""' + "}" * 50_000: True,
        "-" + "9" * 1100 + "." + "0" * 1100 + "e" + "1" * 1100: True,
        '{"' + "n" * 60_000 + '" : 1}': True,
        "[" * 1100 + "1," + "]" * 1100: False,
        "[" * 1100 + "NaN" + "]" * 1100: False,
        "[" * 1100 + "}" + "]" * 1099: False,
        "[" * 1100 + "]" * 1099: False,
        "0" + "9" * 1100: False,
        '{"' + "n" * 60_000 + '\\x": 1}': False,
    }
    expected_field = "7" * 1100 + "[" * 1100
    texts = [
        f'{{"b": {value}, "a": "{expected_field}"}}' for value in validity_by_value
    ]
    parsed_df = with_json_object(
        make_df(spark, "n int, text string", enumerate(texts)), "text"
    )
    actual = [
        field
        for _, field in tuples(parsed_df.select("n", get_string_field("object", "a")))
    ]
    assert actual == [
        expected_field if valid else None for valid in validity_by_value.values()
    ]


def test_validity_and_fields_match_python_parser(spark):
    rng = random.Random(3)
    texts = [random_object(rng) for _ in range(3000)]
    texts += [corrupt(rng, text) for text in texts]
    deep_list = "[" * 990 + "]" * 990
    deep_object = '{"b":' * 990 + "1" + "}" * 990
    texts += [f'{{"a":{deep_list}}}', f'{{"a":{deep_object}}}', f"{{}},{deep_object}"]

    parsed_df = with_json_object(
        make_df(spark, "n int, text string", enumerate(texts)), "text"
    )
    actual_df = parsed_df.select(
        "n",
        parsed_df["object"].isNotNull(),
        get_string_field("object", "a"),
        get_string_array_field("object", "a"),
    )
    for n, *values in tuples(actual_df):
        assert tuple(values) == parse_json_in_python(texts[n]), texts[n]
