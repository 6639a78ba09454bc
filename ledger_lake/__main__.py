"""The entry point for ``python -m ledger_lake`` and for ``spark-submit``."""

from ledger_lake.cli import main

if __name__ == "__main__":
    main()
