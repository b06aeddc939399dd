from tillworks import cli
from tillworks.llm import queries

if __name__ == "__main__":
    cli.main(commands=cli.discover_commands(queries))
