"""Entry point for ``python -m heatledger`` and for ``spark-submit``."""

from heatledger.cli import main

if __name__ == "__main__":
    main()
