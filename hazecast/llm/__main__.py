"""Run a corpus job: python -m hazecast.llm JOB DATA_DIR [options]."""

import sys

from hazecast import cli
from hazecast.llm import jobs

if __name__ == "__main__":
    sys.exit(cli.main(offered=cli.discover_jobs([jobs])))
