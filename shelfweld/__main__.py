from shelfweld.cli import main

main()
