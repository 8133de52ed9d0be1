"""Export pipeline: turns downloaded files into cleaned tables, daily summaries and published text files."""
