"""Run a corpus job on a directory of tables: `python -m waferline.llm JOB DATA_DIR OUTPUT_DIR`."""

import argparse
import inspect
from collections.abc import Sequence

from waferline.llm import queries
from waferline.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.simhash_components,
        queries.embedding_components,
        queries.quality_scores,
        queries.quality_rule_verdicts,
        queries.token_counts,
        queries.temperature_mix,
        queries.packed_sequences,
        queries.token_file_round_trip,
        queries.warc_round_trip,
        queries.formatted_conversations,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "waferline.llm",
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument(
        "data_dir", help="folder with one <table>.parquet per corpus table"
    )
    parser.add_argument(
        "output_dir", help="folder for the job's files and its Parquet result"
    )
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    job_kwargs = (
        {"output": args.output_dir}
        if "output" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(build_session(f"waferline {args.job}"), args.data_dir, **job_kwargs)
    result_df.write.parquet(f"{args.output_dir}/{args.job}")


if __name__ == "__main__":
    main()
