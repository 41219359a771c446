"""Pure-Python reference implementation of the document operators, processing one document at a time."""

import json
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

LINE_RULES = [
    ("heading_1", r"# \s*(.*?)\s*"),
    ("heading_2", r"## \s*(.*?)\s*"),
    ("heading_3", r"### \s*(.*?)\s*"),
    ("divider", r"\s*---\s*"),
    ("bulleted_list_item", r"\s*- (.*\S)\s*"),
    ("numbered_list_item", r"\s*[\d②].*?\. (.*?)\s*"),
    ("paragraph", r"(.*\S.*)"),
]
SPAN_RULES = [
    (re.compile(r"\*\*\[(?P<text>[^]]+)]\((?P<url>[^)]+)\)\*\*"), True),
    (re.compile(r"\[(?P<text>[^]]+)]\((?P<url>[^)]+)\)"), False),
    (re.compile(r"\*\*(?P<text>[^*]+)\*\*"), True),
]
CHAT_RULES = [
    (r"# (.*)", lambda heading: f"*{heading.strip()}*\n"),
    (r"###? (.*)", lambda heading: f"\n*{heading.strip()}*"),
    (r"\s*\| ?---(.*)", lambda _: None),
    (
        r"\s*\|(.*)",
        lambda row_text: "  "
        + " | ".join(map(str.strip, re.findall(r"([^|]*)\|", row_text))),
    ),
    (r"\s*- (.*\S)\s*", lambda item_text: "  • " + item_text.replace("**", "*")),
    (r"\s*(---)\s*", lambda _: "\n" + "━" * 18),
    (r"(\s*)", lambda _: ""),
    (r"(.*)", lambda line: line.replace("**", "*")),
]


class Block(NamedTuple):
    kind: str
    content: str | None
    lines: list[str]

    @property
    def is_prose(self) -> bool:
        return self.kind == "paragraph" or self.kind.endswith("item")

    @property
    def grid(self) -> list[list[str]]:
        header, _, *body = (
            re.findall(r"[^|\s](?:[^|]*[^|\s])?", line) for line in self.lines
        )
        return [
            (cells + [""] * len(header))[: len(header)]
            for cells in (header, *filter(None, body))
        ]


def blocks(markdown: str | None) -> Iterator[Block]:
    pending_lines = deque((markdown or "").splitlines())
    while pending_lines:
        lines = [pending_lines.popleft()]
        if (
            re.match(r"\s*\|", lines[0])
            and pending_lines
            and "|---" in pending_lines[0]
        ):
            while len(lines) < 2 or (
                pending_lines and re.match(r"\s*\|", pending_lines[0])
            ):
                lines.append(pending_lines.popleft())
            yield Block("table", None, lines)
        elif lines[0].strip():
            rule_matches = (
                (kind, re.fullmatch(pattern, lines[0])) for kind, pattern in LINE_RULES
            )
            yield next(
                Block(kind, match.lastindex and match[1], lines)
                for kind, match in rule_matches
                if match
            )


def spans(text: str) -> list[tuple[str, str | None, bool]]:
    parsed_spans, plain_text = [], ""
    while text:
        match, bold = next(
            (
                (match, bold)
                for pattern, bold in SPAN_RULES
                if (match := pattern.match(text))
            ),
            (None, False),
        )
        if match:
            parsed_spans += [
                (plain_text, None, False),
                (match["text"], match.groupdict().get("url"), bold),
            ]
        plain_text, text = (
            ("", text[match.end() :]) if match else (plain_text + text[0], text[1:])
        )
    return [span for span in (*parsed_spans, (plain_text, None, False)) if span[0]] or [
        ("", None, False)
    ]


def split_bold_spans(text: str) -> list[tuple[str, bool]]:
    return [
        (segment, bool(index % 2))
        for index, segment in enumerate(text.split("**"))
        if segment
    ]


def digest(markdown: str) -> str:
    lines = markdown.splitlines()
    marker_index = next(
        (index for index, line in enumerate(lines) if "변동 방향" in line), len(lines)
    )
    end_index = next(
        (
            index
            for index, line in enumerate(lines)
            if index > marker_index and line.startswith("##")
        ),
        None,
    )
    formatted_lines = [
        next(
            formatter(match[1])
            for pattern, formatter in CHAT_RULES
            if (match := re.fullmatch(pattern, line))
        )
        for line in lines[:end_index]
    ]
    return "\n".join(line for line in formatted_lines if line is not None).strip()


def compact(value: object) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def make_text_object(content: str, url: str | None = None, bold: bool = False) -> dict:
    text = {"content": content} | ({"link": {"url": url}} if url else {})
    return {"type": "text", "text": text} | (
        {"annotations": {"bold": True}} if bold else {}
    )


def make_block_object(kind: str, **body: object) -> dict:
    return {"object": "block", "type": kind, kind: body}


def page_block(block: Block) -> dict:
    def make_rich_text(text: str) -> list[dict]:
        return [make_text_object(*span) for span in spans(text)]

    if block.kind == "divider":
        return make_block_object("divider")
    if block.kind == "table":
        rows = [
            make_block_object("table_row", cells=list(map(make_rich_text, cells)))
            for cells in block.grid
        ]
        width = len(block.grid[0])
        return make_block_object(
            "table",
            table_width=width,
            has_column_header=True,
            has_row_header=False,
            children=rows,
        )
    return make_block_object(
        block.kind,
        rich_text=(
            make_rich_text(block.content)
            if block.is_prose
            else [make_text_object(block.content)]
        ),
    )


def database_block(block: Block) -> dict:
    if block.kind == "table":
        return make_block_object(
            "code",
            rich_text=[make_text_object("\n".join(block.lines))],
            language="plain text",
        )
    if not block.is_prose:
        return page_block(block)
    text_objects = [
        (
            make_text_object(segment, bold=True)
            if bold
            else make_text_object(segment) | {"annotations": {}}
        )
        for segment, bold in split_bold_spans(block.content)
    ]
    return make_block_object(
        block.kind, rich_text=text_objects or [make_text_object(block.content)]
    )


def alerts(docs: list[dict]) -> Iterator[tuple[int, str, str, str]]:
    for doc in docs:
        if (
            (doc["flagged_count"] or 0) > 0
            and doc["markdown"] is not None
            and doc["receiver"]
        ):
            link = (
                f"\n\n{'━' * 18}\n📄 *전체 리포트 보기*\n{doc['page_url']}"
                if doc["page_url"]
                else ""
            )
            message = {"msgType": "daily-stock-report", "dmReceiver": doc["receiver"]}
            message |= {name: str(doc[name] or "") for name in ("date_from", "date_to")}
            message["contents"] = digest(doc["markdown"]) + link
            yield doc["doc_id"], doc["receiver"], message["contents"], compact(
                [message]
            )
