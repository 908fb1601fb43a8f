from shelfweld.cli import main
from shelfweld.llm import jobs

main(modules=[jobs])
