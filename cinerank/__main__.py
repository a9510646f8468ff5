from cinerank.cli import main

main()
