"""CLI entry point for the corpus reports: ``python -m tillworth.llm JOB --input SOURCE --output FOLDER``."""

import sys

from tillworth.cli import Program, main
from tillworth.llm import jobs, model_jobs

OPTION_HELP = {
    "window_words": "consecutive words of a benchmark item that count as a leak",
    "min_bytes": "length from which a repeated string is removed",
    "model": "file of a saved model; one is fitted to the input if left out",
    "components": "most principal components to keep",
    "index": "folder of a saved lexical index; the input's documents are indexed if left out",
    "tokenizer": "a .json or .model vocabulary file; the default one in $TOKENIZER_DIR if left out",
    "cache": "folder that keeps token counts from one run to the next",
    "crawled_at": "time of the captures, such as 2024-03-01T12:00Z",
}

CORPUS = Program(
    "tillworth.llm",
    "Reports on a training corpus, on Spark.",
    [jobs, model_jobs],
    OPTION_HELP,
)

if __name__ == "__main__":
    sys.exit(main(program=CORPUS))
