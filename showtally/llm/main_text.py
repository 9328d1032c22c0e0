"""Main text extraction from web pages using a conditional random field (CRF) over HTML blocks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.llm.batches import split_batches
from showtally.llm.chain_crf import Chain, ChainModel, train_chain_model
from showtally.llm.html_blocks import (
    Block,
    extract_block_features,
    get_edge_types,
    extract_leaf_blocks,
)
from showtally.llm.tables import prepare_for_python_tasks
from showtally.parameters import require_positive


def sample_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_pages`` rows, by hashing ``page_id``."""
    id_hash = F.pmod(F.xxhash64("page_id"), F.lit(2**40))
    sample_fraction = (
        2 * (require_positive(max_pages, "max_pages") + 10) / max(pages.count(), 1)
    )
    return (
        pages.where(id_hash < sample_fraction * 2**40).orderBy(id_hash).limit(max_pages)
    )


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``html`` and ``main_blocks`` for pages that mark up their main content.

    These weak labels can replace hand-labelled pages. Main blocks are those inside an ``article``
    or ``main`` element and outside any element marked as something other than content.
    """

    @F.arrow_udf("array<string>")
    def main_blocks_udf(htmls: pa.Array) -> pa.Array:
        def is_main(block: Block) -> bool:
            tags = {block.element.tag, *block.element.tags}
            return block.element.hints == {"content"} and bool(
                tags & {"article", "main"}
            )

        blocks_per_page = (
            filter(is_main, extract_leaf_blocks(html.as_py())) for html in htmls
        )
        return pa.array(
            [[block.text for block in blocks] for blocks in blocks_per_page],
            pa.list_(pa.string()),
        )

    main_blocks = main_blocks_udf.asNondeterministic()("html").alias("main_blocks")
    return pages.select("page_id", "html", main_blocks).where(F.size("main_blocks") > 0)


def train_extractor(labelled_pages: DataFrame, max_pages: int = 2000) -> ChainModel:
    """Train the CRF on at most ``max_pages`` rows of ``page_id``, ``html`` and ``main_blocks``.

    ``main_blocks`` lists the texts of the page's main blocks in page order; null means none. Pages
    are parsed on the executors, and only their features are collected to the driver. A model
    trained on no pages extracts nothing.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        element_types = (pa.list_(pa.string()), pa.int32(), pa.bool_())
        schema = pa.schema(zip(Chain._fields, map(pa.list_, element_types)))
        for batch in split_batches(batches, "html"):
            chains = [
                _build_labelled_chain(**page)._asdict() for page in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(chains, schema)

    sample = sample_pages(
        labelled_pages.select("page_id", "html", "main_blocks"), max_pages
    )
    chains = sample.drop("page_id").mapInArrow(
        featurize_batches,
        "features array<array<string>>, edges array<int>, labels array<boolean>",
    )
    return train_chain_model(Chain(*row) for row in chains.collect())


def _build_labelled_chain(html: str | None, main_blocks: list[str] | None) -> Chain:
    """Build a training sequence by aligning ``main_blocks`` with the page's blocks.

    Repeated text, such as a title that also appears in a menu, is disambiguated by the positions
    of the neighbouring main blocks.
    """
    blocks = extract_leaf_blocks(html)
    main_texts = main_blocks or []
    texts = [block.text for block in blocks]
    positions = []
    for text in main_texts:
        start = positions[-1] + 1 if positions else 0
        if text in texts[start:]:
            positions.append(texts.index(text, start))
    for i in reversed(range(len(positions) - 1)):
        earliest = positions[i]
        positions[i] = max(
            p for p in range(earliest, positions[i + 1]) if texts[p] == texts[earliest]
        )
    main_positions = set(positions)
    return Chain(
        extract_block_features(blocks),
        get_edge_types(blocks),
        [p in main_positions for p in range(len(texts))],
    )


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and ``n_chars`` from each row's full ``html``.

    The text consists of the blocks the model labels as main, in page order and joined by a single
    space. It is empty if the page is null or has no main blocks. Malformed HTML is parsed
    leniently, with no limit on length or nesting depth. Duplicate rows and rows with a null id or
    URL are processed normally. Extra columns are ignored, and empty input returns an empty result.
    """

    def extract_page_text(html: str | None) -> str:
        blocks = extract_leaf_blocks(html)
        labels = model.decode(extract_block_features(blocks), get_edge_types(blocks))
        return " ".join(
            [block.text for block, is_main in zip(blocks, labels) if is_main]
        )

    @F.arrow_udf("string")
    def main_text_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py()) for html in htmls], pa.string()
        )

    pages = prepare_for_python_tasks(pages.select("page_id", "url", "html"))
    extracted = pages.select("page_id", "url", main_text_udf("html").alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
