from notchwork.cli import main
from notchwork.llm.jobs import JOBS

main(jobs=JOBS, program="notchwork.llm")
