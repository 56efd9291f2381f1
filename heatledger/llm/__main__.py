"""Entry point for ``python -m heatledger.llm``: each job of ``queries`` is a subcommand."""

from heatledger.cli import main

if __name__ == "__main__":
    main(packages=["heatledger.llm"])
