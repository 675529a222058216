"""Entry point. Run ``python -m newsvet <command> ...``, or pass this file to ``spark-submit``."""

from newsvet.cli import main

if __name__ == "__main__":
    main()
