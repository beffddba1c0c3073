"""Entry point for `python -m screentide` and for `spark-submit`."""

from screentide.cli import main

if __name__ == "__main__":
    main()
