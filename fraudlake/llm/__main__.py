"""``python -m fraudlake.llm COMMAND``: run a function from ``commands``, with its parameters as CLI options."""

import sys
from collections.abc import Sequence

from fraudlake.cli import CommandLineApp
from fraudlake.commands import get_public_functions
from fraudlake.llm import commands


def main(argv: Sequence[str] | None = None) -> int:
    """Run one corpus command."""
    help_texts = commands.OPTION_HELP, commands.LOCATION_HELP
    app = CommandLineApp(
        "fraudlake.llm",
        "Training corpora on Spark.",
        get_public_functions(commands),
        *help_texts
    )
    return app.run(argv)


if __name__ == "__main__":
    sys.exit(main())
