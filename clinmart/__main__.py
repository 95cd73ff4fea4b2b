from clinmart.cli import main

main()
