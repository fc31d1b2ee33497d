"""Run one operator over a data folder: `python -m threatlake.llm <job> <data folder>`."""

from threatlake.__main__ import main
from threatlake.llm import queries
from threatlake.plans import discover_jobs

if __name__ == "__main__":
    main(available=discover_jobs(queries))
