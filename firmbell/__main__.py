"""Entry point for ``python -m firmbell`` and ``spark-submit``."""

from firmbell.cli import main

if __name__ == "__main__":
    main()
