"""Run the four register builds: ``python -m legajo <tables folder>``.

Prints one line per stage and exits with status 1 when a stage's contract
fails, so a scheduler can stop downstream work.
"""

from __future__ import annotations

import sys

from legajo.plans.builds import full_run, run_failed
from legajo.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) != 1:
        print("usage: python -m legajo <tables folder>", file=sys.stderr)
        return 2
    spark = build_session()
    stages = full_run(spark, argv[0])
    for row in stages.orderBy("orden").collect():
        print(f"{row.orden} {row.stage} rows={row.filas} ok={row.ok}")
    return 1 if run_failed(stages) else 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
