"""Run one job over a folder of input tables: ``python -m headway <job> <folder> [rows]``.

``<job>`` is ``<module>.<function>`` under ``headway.plans`` (for example
``network.build_stops`` or ``equity.equity_overlay``); the first ``rows``
result rows (default 20) are printed.
"""

from __future__ import annotations

import importlib
import sys

from headway.session import build_session


def main(argv: list[str]) -> int:
    if len(argv) < 2 or "." not in argv[0]:
        print(__doc__)
        return 2
    module, func = argv[0].rsplit(".", 1)
    job = getattr(importlib.import_module(f"headway.plans.{module}"), func)
    spark = build_session("headway")
    result = job(spark, argv[1])
    result.show(int(argv[2]) if len(argv) > 2 else 20, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
