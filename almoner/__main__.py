from almoner.cli import main

main()
