"""Entry point for ``python -m chatlens`` and ``spark-submit``."""

from chatlens.cli import main

if __name__ == "__main__":
    main()
