"""CLI entry point for the corpus queries: ``python -m cabcordon.llm QUERY DATA_DIR [--out OUT_DIR]``."""

from cabcordon.cli import find_jobs_in_modules, main
from cabcordon.llm import queries

if __name__ == "__main__":
    main(jobs=find_jobs_in_modules(queries))
