"""CLI entry point for the corpus jobs: ``python -m bulkframe.llm run JOB INPUT``."""

from bulkframe.__main__ import main
from bulkframe.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
