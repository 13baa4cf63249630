"""Run a corpus job by name: ``python -m hoopworth.llm JOB --data-dir FOLDER``."""

from hoopworth.cli import main
from hoopworth.llm import jobs

JOBS = (
    jobs.warc_archive,
    jobs.language_id,
    jobs.simhash_dedup,
    jobs.benchmark_decontamination,
    jobs.length_bucket_packing,
    jobs.exact_top_k,
    jobs.quality_classifier,
    jobs.toxicity,
    jobs.substring_dedup,
    jobs.suffix_array_dedup,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
