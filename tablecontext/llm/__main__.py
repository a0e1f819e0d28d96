"""Run a corpus job from the command line: ``python -m tablecontext.llm JOB --tables FOLDER``."""

from tablecontext.cli import main
from tablecontext.llm import queries

main(modules=[queries])
