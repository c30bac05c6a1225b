"""CLI entry point for ``python -m strata`` and spark-submit."""

from strata.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
