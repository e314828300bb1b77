"""Format canonical turns as training text with a loss mask, using a lossless encoding."""

import re
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit

from tallymart.llm.corpus import map_rows, or_empty

# Opening and closing turn markers for each standard role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# For other roles, the role name goes between the first two markers and the text before the third.
FALLBACK_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
RESERVED_TOKENS = ("<s>", "<unk>")
FORMATTED_SCHEMA = (
    "section bigint, part int, text string, loss_spans array<struct<start: int, end: int>>, "
    "spread boolean"
)


class ChatTemplate:
    """A chat template that wraps turns in role markers and escapes control tokens in their text.

    Escaping inserts a backslash after a control token's first character. Tokens that already have
    backslashes there get one more, which makes escaping reversible. All other text is unchanged.
    """

    def __init__(
        self,
        markers: Mapping[str, tuple[str, str]] = ROLE_MARKERS,
        other_role: tuple[str, str, str] = FALLBACK_ROLE_MARKERS,
        reserved_tokens: Iterable[str] = RESERVED_TOKENS,
    ):
        self.markers = markers
        self.other_role = other_role
        self._roles = {opening: role for role, (opening, _) in markers.items()}
        tokens = sorted({*chain(*markers.values()), *other_role, *reserved_tokens})
        heads = {token[0] for token in tokens}
        tails = "".join(token[1:] for token in tokens)
        has_prefix_conflict = any(
            next_token.startswith(token)
            for token, next_token in zip(tokens, tokens[1:])
        )
        if (
            has_prefix_conflict
            or min(map(len, tokens)) < 2
            or (heads | {"\\"}) & set(tails)
            or "\\" in heads
        ):
            raise ValueError("control strings must not overlap or hold a backslash")
        if len({*self._roles, other_role[0]}) <= len(markers):
            raise ValueError("every role needs its own opening marker")
        token_parts = [(re.escape(token[0]), re.escape(token[1:])) for token in tokens]
        self._control = re.compile(f"({'|'.join(map(re.escape, tokens))})")
        self._unsafe = re.compile(
            "|".join(rf"{head}(?=\\*{tail})" for head, tail in token_parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{head}\\(?=\\*{tail})" for head, tail in token_parts)
        )

    def escape(self, text: str) -> str:
        """Escape all control tokens in `text`."""
        return self._unsafe.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Reverse `escape` to restore the original text."""
        return self._escaped.sub(lambda match: match[0][0], text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Return a turn's opening marker, escaped text and closing marker."""
        prefix, separator, suffix = self.other_role
        opening, closing = self.markers.get(role) or (
            prefix + self.escape(role) + separator,
            suffix,
        )
        return opening, self.escape(text), closing

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text into one `(role, text)` pair per turn."""
        fragments = self._control.split(formatted)
        marker_text_pairs = zip(fragments[1::2], fragments[2::2])
        for opening, text in marker_text_pairs:
            role = self._roles.get(opening)
            if role is None:
                role = self.unescape(text)
                text = next(marker_text_pairs)[1]
            next(marker_text_pairs)
            yield role, self.unescape(text)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    section_turns: int = 1024,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render conversations as `text`, with `loss_spans` marking assistant text in code points.

    `turns` must have `conv_id`, `turn`, `role` and `text`; other columns are dropped. Turns are
    sorted by number (nulls last), then role and text. Duplicate rows are kept, null roles and texts
    become empty strings, and rows with a null id form a single conversation.

    A conversation usually produces one row. Long ones are split into rows ordered by `section` and
    `part`: each range of `section_turns` turn numbers is processed independently, and a new part
    starts after `part_chars` characters. Splits fall on turn boundaries, so each row can be parsed
    on its own. `spread` flags conversations that extend beyond section 0; the rows of any other
    conversation are contiguous within one partition.
    """
    section = coalesce(floor(col("turn") / section_turns), lit(2**63 - 1))
    message_cols = [or_empty(name).alias(name) for name in ("role", "text")]
    rows = turns.select("conv_id", section.alias("section"), "turn", *message_cols)
    # A sentinel row with a null turn sorts first in section 0 and signals that other sections exist.
    sentinels = rows.where(col("section") != 0).select("conv_id").distinct()
    sentinels = sentinels.withColumns({"section": lit(0), "text": lit("")})
    rows = rows.unionByName(sentinels, allowMissingColumns=True)
    sorted_rows = rows.repartition("conv_id", "section").sortWithinPartitions(
        *rows.columns
    )
    format_partition = partial(
        _write, template=template or ChatTemplate(), part_chars=part_chars
    )
    return map_rows(
        sorted_rows,
        format_partition,
        f"conv_id {dict(rows.dtypes)['conv_id']}, {FORMATTED_SCHEMA}",
    )


def _write(
    rows: Iterable[dict], template: ChatTemplate, part_chars: int
) -> Iterator[dict]:
    for (conv_id, section), group in groupby(rows, itemgetter("conv_id", "section")):
        first_row = next(group)
        is_sentinel = section == 0 and first_row["turn"] is None
        turns = group if is_sentinel else chain([first_row], group)
        metadata = dict(
            conv_id=conv_id, section=section, spread=is_sentinel or section != 0
        )
        for part, (text, spans) in enumerate(
            _render_parts(turns, template, part_chars)
        ):
            yield metadata | dict(part=part, text=text, loss_spans=spans)


def _render_parts(
    turns: Iterable[dict], template: ChatTemplate, part_chars: int
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    fragments, spans, length = [], [], 0
    for turn in turns:
        if length >= part_chars:
            yield "".join(fragments), spans
            fragments, spans, length = [], [], 0
        opening, text, closing = template.render(turn["role"], turn["text"])
        start = length + len(opening)
        if turn["role"] == "assistant":
            spans.append((start, start + len(text)))
        fragments += (opening, text, closing)
        length = start + len(text) + len(closing)
    if fragments:
        yield "".join(fragments), spans
