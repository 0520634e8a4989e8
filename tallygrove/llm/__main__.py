"""Run one corpus query: `python -m tallygrove.llm <query> <tables> <output>`."""

from argparse import ArgumentParser

from tallygrove.llm.queries import QUERIES
from tallygrove.session import build_session
from tallygrove.sources.writers import require_new_path

parser = ArgumentParser(prog="tallygrove.llm")
parser.add_argument("query", choices=QUERIES)
parser.add_argument("tables", help="the folder with documents, labels and benchmark")
parser.add_argument("output", help="a new Parquet table")
args = parser.parse_args()

spark = build_session(f"tallygrove {args.query}")
require_new_path(spark, args.output)
QUERIES[args.query](spark, args.tables).write.parquet(args.output)
