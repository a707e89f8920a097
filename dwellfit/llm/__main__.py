"""Run a corpus job from the command line: `python -m dwellfit.llm JOB --data DIR [--output DIR]`."""

from dwellfit.__main__ import main
from dwellfit.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
