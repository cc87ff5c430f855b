"""Entry point for `python -m stockwire` and `spark-submit`."""

from stockwire.cli import main

if __name__ == "__main__":
    main()
