from tillhouse.cli import main
from tillhouse.commands import discover_commands
from tillhouse.llm import queries

if __name__ == "__main__":
    main(commands=discover_commands(queries))
