from botica.cli import main

main()
