"""Run a corpus job on a data directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from tillhouse.llm.byte_bpe import byte_bpe_round_trip
from tillhouse.llm.jaccard_join import near_duplicate_groups
from tillhouse.llm.language import language_predictions
from tillhouse.llm.packing import packing_layout
from tillhouse.llm.quality import quality_selection
from tillhouse.llm.substring_dedup import repeated_window_removal
from tillhouse.llm.suffix_dedup import repeated_passage_removal
from tillhouse.llm.token_counts import unigram_token_counts
from tillhouse.llm.vector_search import nearest_embeddings
from tillhouse.llm.winnowing import document_fingerprints
from tillhouse.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        byte_bpe_round_trip,
        document_fingerprints,
        language_predictions,
        near_duplicate_groups,
        nearest_embeddings,
        packing_layout,
        quality_selection,
        repeated_passage_removal,
        repeated_window_removal,
        unigram_token_counts,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillhouse.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument("--out", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.job), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
