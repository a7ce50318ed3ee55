"""Command line: ``python -m lede sentences|dump ...`` runs a whole job.

Run it with spark-submit (or plain python for a local session); the session's
``spark.checkpoint.dir`` must name a folder shared by the cluster.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from lede.plans.runs import RunReport, run_dump_files, run_dump_to_sentence_table, run_sentence_table
from lede.rules import DEFAULT_RULES

# Options that add an entry to a rule list: the list and what an entry is.
RULE_OPTIONS = {
    "redirect-prefix": ("redirect_prefixes", "start of a text that makes a page a redirect"),
    "title-marker": ("internal_title_markers", "part of a title that makes a page internal"),
    "link-prefix": ("namespace_link_prefixes", "start of links that are removed with their captions"),
    "disambiguation-phrase": ("disambiguation_phrases", "part of a first sentence that marks a disambiguation page"),
}


def run(argv: list[str] | None = None) -> RunReport:
    """Run the job that the arguments describe."""
    parser = argparse.ArgumentParser(prog="lede")
    sub = parser.add_subparsers(dest="command", required=True)
    s = sub.add_parser("sentences", help="sentence table from page revisions")
    s.add_argument("--tables", required=True, help="folder with page_revisions, kb_entities and the lexicons")
    s.add_argument("--out", required=True, help="sentence table path")
    s.add_argument("--rejected", help="where to write pages that yield no sentence")
    d = sub.add_parser("dump", help="sentence table from export files or raw export chunks")
    source = d.add_mutually_exclusive_group(required=True)
    source.add_argument("--files", help="export file (.xml or .xml.bz2), or a folder of them")
    source.add_argument("--chunks", help="parquet of (chunk_id, dump_file, xml)")
    d.add_argument("--lang", default="", help="read only --files whose name starts with this language")
    d.add_argument("--tables", required=True, help="folder with kb_entities and the lexicons")
    d.add_argument("--out", required=True, help="sentence table path")
    d.add_argument("--quarantine", required=True, help="where to write unreadable chunks")
    for command in (s, d):
        for option, (_, what) in RULE_OPTIONS.items():
            command.add_argument(f"--{option}", action="append", default=[], help=f"another {what}; may be repeated")
    args = parser.parse_args(argv)
    rules = DEFAULT_RULES.extended(**{name: vars(args)[option.replace("-", "_")] for option, (name, _) in RULE_OPTIONS.items()})

    spark = SparkSession.builder.appName(f"lede-{args.command}").getOrCreate()
    if not spark.sparkContext.getCheckpointDir():
        raise SystemExit("set spark.checkpoint.dir to a folder shared by the cluster")
    if args.command == "sentences":
        report = run_sentence_table(spark, args.tables, args.out, args.rejected, rules)
    elif args.files:
        report = run_dump_files(spark, args.files, args.tables, args.out, args.quarantine, args.lang, rules)
    else:
        report = run_dump_to_sentence_table(spark, args.chunks, args.tables, args.out, args.quarantine, rules)
    return report


if __name__ == "__main__":
    print(json.dumps(run().__dict__, default=str))
