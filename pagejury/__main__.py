from pagejury.cli import main

main()
