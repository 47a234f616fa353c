"""Browser family labels from raw user agents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Families in test order: the first whose name occurs in the agent wins.
BROWSER_FAMILIES = ("Opera", "Chrome", "Firefox")

# Characters that a regex '.' does not match (Java's line terminators): an agent holding
# one of them can never match ".*Opera.*" as a whole, so it keeps its own text.
LINE_TERMINATORS = "\n\r\u0085\u2028\u2029"


def has_line_break(agent: Column) -> Column:
    return agent.rlike("[" + LINE_TERMINATORS + "]")


def browser_family(agent: Column | str) -> Column:
    """'Opera', 'Chrome' or 'Firefox' when the whole agent matches ``.*<name>.*``.

    Matching is case-sensitive. Any other agent is returned unchanged and NULL stays NULL.
    "Whole agent matches .*X.*" is the same as "contains X and holds no line terminator",
    which is evaluated as a substring search plus one character-class scan instead of a
    backtracking regex per family.
    """
    a = F.col(agent) if isinstance(agent, str) else agent
    label = a
    for family in reversed(BROWSER_FAMILIES):
        label = F.when(a.contains(family), F.lit(family)).otherwise(label)
    return F.when(has_line_break(a), a).otherwise(label)


def browser_bands(agent: Column | str, bands: dict, default) -> Column:
    """Pick a per-family value (a Column or literal) for the agent's browser family."""
    a = F.col(agent) if isinstance(agent, str) else agent
    fam = browser_family(a)
    out = default if isinstance(default, Column) else F.lit(default)
    for family in reversed(BROWSER_FAMILIES):
        value = bands[family]
        out = F.when(fam == F.lit(family), value if isinstance(value, Column) else F.lit(value)).otherwise(out)
    return out
