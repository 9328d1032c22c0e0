"""Knowledge base retrieval: chunking, embedding, index maintenance and search."""
