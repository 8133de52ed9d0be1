"""Reference implementations of the jobs in DuckDB SQL, not designed to scale.

The statements are the `.sql` files next to the jobs, and the tests compare each job's output with its statement's.
`{{name}}` expands to the statement of that name, and `{{macro column}}` to one of the macros below.
"""

import re
from pathlib import Path

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_TRIM_TEMPLATE = (
    f"regexp_replace(@, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"
)
_NUMBER_PATTERN = r"[+-]?[0-9]{1,12}([.,][0-9]{1,6})?"
_DATETIME_PATTERN = r"[0-9]{4}(-[0-9]{2}-|\.[0-9]{2}\.)[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"

_SQL_MACROS = {
    "trimmed": _TRIM_TEMPLATE,
    "folded": f"lower({_TRIM_TEMPLATE})",
    "underscored": f"regexp_replace({_TRIM_TEMPLATE}, '{_WHITESPACE_PATTERN}+', '_', 'g')",
    "filled": f"coalesce({_TRIM_TEMPLATE} <> '', false)",
    "number": f"if(regexp_full_match({_TRIM_TEMPLATE}, '{_NUMBER_PATTERN}'), replace({_TRIM_TEMPLATE}, ',', '.'), NULL)::DECIMAL(18, 6)",
    "day": (
        f"try_cast(if(regexp_full_match({_TRIM_TEMPLATE}, '{_DATETIME_PATTERN}') AND {_TRIM_TEMPLATE} >= '0001', "
        f"replace(left({_TRIM_TEMPLATE}, 10), '.', '-'), NULL) AS DATE)"
    ),
}
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def render_statement(name: str) -> str:
    """Render the statement `name` as SQL that is ready to run against views named after the landed tables."""

    def expand_placeholder(match: re.Match) -> str:
        identifier, column = match.groups()
        return (
            _SQL_MACROS[identifier].replace("@", column)
            if column
            else f"(\n{render_statement(identifier)})"
        )

    return re.sub(
        r"\{\{(\w+) ?([\w.]*)}}",
        expand_placeholder,
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
