"""Entry point for ``python -m kerbside`` and ``spark-submit``."""

from kerbside.cli import main

if __name__ == "__main__":
    main()
