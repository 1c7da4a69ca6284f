"""Near-duplicate detection using an exact self-join on the Jaccard similarity of word shingles."""

from tillhouse.llm.jaccard_join.join import (
    drop_near_duplicates,
    link_near_duplicates,
    near_duplicate_groups,
)

__all__ = ["drop_near_duplicates", "link_near_duplicates", "near_duplicate_groups"]
