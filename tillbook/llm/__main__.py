"""Entry point for running the operators with ``python -m tillbook.llm``."""

from tillbook.llm.cli import main

if __name__ == "__main__":
    main()
