"""CLI entry point for ``python -m cabcordon`` and ``spark-submit``."""

from cabcordon.cli import main

if __name__ == "__main__":
    main()
