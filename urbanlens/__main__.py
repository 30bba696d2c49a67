from urbanlens.jobs import main

main()
