from vivabench.cli import main

main()
