"""Entry point for ``python -m fraudlens`` and ``spark-submit``."""

from fraudlens.cli import main

if __name__ == "__main__":
    main()
