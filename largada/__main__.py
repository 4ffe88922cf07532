"""Entry point for ``python -m largada``; this file can also be passed to ``spark-submit``."""

from largada.cli import main

if __name__ == "__main__":
    main()
