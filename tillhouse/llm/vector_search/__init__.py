"""Exact top-k inner product search using vector approximation files (VA-files)."""

from tillhouse.llm.vector_search.search import (
    fixed_point,
    nearest_embeddings,
    top_inner_products,
)

__all__ = ["fixed_point", "nearest_embeddings", "top_inner_products"]
