"""Column expressions that serialise chat turns to a single string and parse them back."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: ``start`` followed by the turns, each wrapped in its role's opening and closing markers.

    A role not in ``roles`` is written as ``other[0]``, the role, ``other[1]``, the text, ``other[2]``. All markers are
    control strings. They must be distinct, have at least two characters and contain no backslash.
    """

    start: str = "<s>"
    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "<<SYS>>", "<</SYS>>"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[REPLY]", "</s>"),
    )
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/SAYS]")

    @property
    def controls(self) -> list[str]:
        """The control strings, which never occur in escaped text."""
        return [
            self.start,
            *(marker for _, *markers in self.roles for marker in markers),
            *self.other,
        ]

    def escape(self, text: Column) -> Column:
        """Double each backslash, and insert a backslash after the first character of each control string."""
        return F.regexp_replace(
            text, rf"\\|(?={'|'.join(map(re.escape, self.controls))}).", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Restore the original text from the output of ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def opening(self, role: Column) -> Column:
        """Return the prefix for a turn with the given role."""
        fallback = F.concat(
            F.lit(self.other[0]), self.escape(role), F.lit(self.other[1])
        )
        return F.coalesce(
            *(F.when(role == name, marker) for name, marker, _ in self.roles), fallback
        )

    def closing(self, role: Column) -> Column:
        """Return the suffix for a turn with the given role."""
        return F.coalesce(
            *(F.when(role == name, marker) for name, _, marker in self.roles),
            F.lit(self.other[2]),
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``(role, text)`` structs."""
        marker_pairs = [*(markers for _, *markers in self.roles), self.other[::2]]
        turn_pattern = "(?s)" + "|".join(
            ".*?".join(map(re.escape, pair)) for pair in marker_pairs
        )
        fallback_pattern = "(?s)^" + "(.*)".join(map(re.escape, self.other))

        def build_turn(role: Column, text: Column) -> Column:
            return F.struct(role.alias("role"), self.unescape(text).alias("text"))

        def parse_turn(raw: Column) -> Column:
            role_cases = [
                F.when(
                    raw.startswith(opening),
                    build_turn(
                        F.lit(name),
                        F.substring(
                            raw,
                            len(opening) + 1,
                            F.length(raw) - len(opening + closing),
                        ),
                    ),
                )
                for name, opening, closing in self.roles
            ]
            role, text = (
                F.regexp_extract(raw, fallback_pattern, group) for group in (1, 2)
            )
            return F.coalesce(*role_cases, build_turn(self.unescape(role), text))

        return F.transform(
            F.regexp_extract_all(formatted, F.lit(turn_pattern), 0), parse_turn
        )
