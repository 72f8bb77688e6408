"""The command line for the corpus jobs: ``python -m flowlens.llm list`` and ``... run JOB DATA_DIR``."""

from flowlens.cli import main

if __name__ == "__main__":
    main(modules=["flowlens.llm.jobs"])
