from trivane.cli import main
from trivane.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, program="trivane.llm")
