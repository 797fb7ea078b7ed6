"""Command-line interface for the corpus queries: `python -m touchline.llm <query> <data_dir> [options]`."""

from touchline.cli import main
from touchline.llm import queries
from touchline.queries.registry import discover_queries

main(queries=discover_queries(queries))
