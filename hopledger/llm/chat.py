"""Chat transcripts rebuilt from event logs and rendered for training.

A log has one row per event: ``conv_id``, ``seq``, ``kind``, ``message`` (its number in the conversation), ``role``
and ``text``. Kinds are ``start`` (opens a message), ``delta`` (appends streamed text), ``edit`` (replaces the text so
far) and ``regenerate`` (drops it, to be streamed anew). Logs are dealt by conversation, sorted by sequence and
folded as they stream by, so a task holds the messages of one conversation and never its whole log.

Each final message is rendered as ``<|im_start|>role``, a line break, its text and ``<|im_end|>``. Inside texts and roles a
backslash goes between ``<`` and ``|``, behind any that are there, so control strings can't be forged and the original
comes back by taking one away. ``loss_spans`` are the places of the assistant's texts.

Null texts and roles are empty. Events of one sequence number are ordered by kind, message and text. Events without a
message of their own open it. A conversation without an id is one of its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
CONTROL, ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
FORMATTED = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()),
                       ("loss_spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def escape(text: str) -> str:
    return CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def render(messages: list[tuple[str, str]]) -> tuple[str, list[dict]]:
    """The transcript of (role, text) messages and the spans under the loss."""
    parts, spans, at = [], [], 0
    for role, text in messages:
        head, body = f"{OPEN}{escape(role).replace('\\', '\\\\').replace('\n', '\\n')}\n", escape(text)
        if role == "assistant":
            spans.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, CLOSE]
        at += len(head) + len(body) + len(CLOSE)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) messages of a transcript."""
    plain = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
    return [(unescape(plain(role)), unescape(text)) for role, text in TURN.findall(formatted)]


def fold(messages: dict[int, list], kind: str, message: int, role: str | None, text: str | None) -> None:
    """Apply one event to the messages, each a role and the pieces of its text."""
    held = messages.setdefault(message, [role or "", []])
    if kind == "start":
        held[0] = role or ""
    if kind in ("edit", "regenerate"):
        held[1].clear()
    if kind != "regenerate" and text:
        held[1].append(text)


def format_chats(events: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_spans`` of every conversation in the log."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = object()
        current, messages, done = nothing, {}, []

        def finish() -> None:
            formatted, spans = render([(role, "".join(pieces)) for _, (role, pieces) in sorted(messages.items())])
            done.append({"conv_id": current, "formatted": formatted, "loss_spans": spans})

        for batch in batches:
            for conv_id, kind, message, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if conv_id != current:
                    if current is not nothing:
                        finish()
                    current, messages = conv_id, {}
                fold(messages, kind, message if message is not None else -1, role, text)
            yield pa.RecordBatch.from_pylist(done, FORMATTED)
            done.clear()
        if current is not nothing:
            finish()
            yield pa.RecordBatch.from_pylist(done, FORMATTED)

    order = ["conv_id", "seq", "kind", "message", "text"]
    ordered = events.select("conv_id", "seq", "kind", "message", "role", "text").repartition("conv_id").sortWithinPartitions(*order)
    return (ordered.select("conv_id", "kind", "message", "role", "text")
            .mapInArrow(run, "conv_id bigint, formatted string, loss_spans array<struct<start: bigint, end: bigint>>"))


def describe_chats(formatted: DataFrame) -> DataFrame:
    """What each transcript holds, read back from it: turns, digests of them and of the text under the loss."""
    sha = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(column.to_pylist() for column in batch.columns)):
                turns, loss = parse(text), "".join(unescape(text[span["start"]:span["end"]]) for span in spans)
                rows.append((conv_id, len(turns), sha("".join(f"{role}\n{said}\n" for role, said in turns)), len(loss), sha(loss), len(text)))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)],
                                             ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        run, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
