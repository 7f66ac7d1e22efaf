"""Decode Protocol Buffers messages into structs with the fields declared in a layout.

Spark's `from_protobuf` requires a package that is not bundled with PySpark. This decoder is
vectorized across an Arrow batch: it reads the first field of every message, then the second, and
so on, so the work runs in numpy instead of a per-value Python loop.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from snapflow.schemas import NUMBER_TYPES, Field, Message, spark_schema

_VARINT, _FIXED_64, _DELIMITED, _GROUP_START, _GROUP_END, _FIXED_32 = range(6)
_WIRE_TYPES = dict.fromkeys(("uint64", "uint32", "int32", "enum"), _VARINT) | {
    "float": _FIXED_32
}
_FIXED_SIZES = {_VARINT: 0, _FIXED_64: 8, _GROUP_START: 0, _GROUP_END: 0, _FIXED_32: 4}
# Decoding uses many times the input size in memory, so limit how much is decoded and returned at once.
_BYTES_AT_A_TIME = 1 << 20
_MESSAGES_AT_A_TIME = 2_048


def decode_message(data: Column, layout: Message) -> Column:
    """Decode `data` into a struct, or null if it is null or malformed at any declared level.

    As in the standard JSON mapping, 64-bit integers become strings and enums become names. Unset
    fields and empty repeated fields are null. Undeclared fields and enum values are skipped.
    """

    @F.arrow_udf(spark_schema(layout, NUMBER_TYPES | {"float": FloatType()}))
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for messages in batches:
            for chunk in _chunk_messages(messages):
                yield decode_array(chunk, layout)

    return decode(data)


def decode_array(messages: pa.Array, layout: Message) -> pa.StructArray:
    """Decode an Arrow binary array with the same semantics as `decode_message`."""
    payloads = messages.fill_null(b"").to_pylist()
    bounds = np.cumsum([0, *map(len, payloads)])
    reader = _WireFormatReader(b"".join(payloads))
    field_starts = (
        base + offset
        for base, payload in zip(bounds.tolist(), payloads)
        for offset in _field_offsets(payload)
    )
    offsets = np.append(np.fromiter(field_starts, np.int64), bounds[-1])
    rows = np.searchsorted(bounds, offsets[:-1], side="right") - 1
    fragments = _Fields(
        rows, offsets[:-1], offsets[1:], tags=0 * rows, numbers=0 * rows
    )
    field_arrays = reader.members(layout, fragments, len(messages))
    null_mask = messages.is_null().to_numpy(zero_copy_only=False, writable=True)
    null_mask[np.searchsorted(bounds, reader.faults, side="right") - 1] = True
    return _build_struct_array(layout, field_arrays, null_mask)


def _chunk_messages(messages: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices within the byte and count limits, each oversized message alone."""
    bounds = np.append(0, np.cumsum(pc.binary_length(messages).fill_null(0).to_numpy()))
    start = 0
    while start < len(messages):
        max_count = (
            np.searchsorted(bounds, bounds[start] + _BYTES_AT_A_TIME, "right")
            - 1
            - start
        )
        length = min(max(int(max_count), 1), _MESSAGES_AT_A_TIME)
        yield messages.slice(start, length)
        start += length


def _field_offsets(payload: bytes) -> Iterator[int]:
    """Yield field offsets through the first field that isn't length-delimited with a one-byte tag.

    Merging the fragments at these offsets reproduces the message, so decoding is vectorized even
    for a single large message.
    """
    offset = 0
    while offset < len(payload):
        yield offset
        if payload[offset] & 0x87 != _DELIMITED:
            return
        size = 0
        for byte_index, byte in enumerate(payload[offset + 1 : offset + 5]):
            size |= (byte & 0x7F) << 7 * byte_index
            if byte < 0x80:
                break
        else:
            return
        offset += 2 + byte_index + size


class _Fields(NamedTuple):
    """Fields from multiple messages as parallel arrays, ordered by byte offset.

    Attributes:
        rows: Output row index of each field.
        starts: Start offset of the field's content.
        ends: End offset of the field's content, where the next field starts.
        tags: Field number and wire type.
        numbers: Decoded value, for varint fields.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    tags: np.ndarray
    numbers: np.ndarray

    def where(self, selector: np.ndarray) -> "_Fields":
        return _Fields(*(array[selector] for array in self))


class _WireFormatReader:
    """Reads fields from concatenated messages and records the offsets of malformed data."""

    def __init__(self, data: bytes) -> None:
        self.data = np.frombuffer(data + b"\0", np.uint8)
        self.faults: list[int] = []

    def members(
        self, layout: Message, messages: _Fields, length: int
    ) -> list[pa.Array]:
        """Return an array of `length` rows per declared field, merging each row's messages."""
        fields, arrays = self._fields_within(messages), []
        for field in layout:
            tag = field.number * 8 + _WIRE_TYPES.get(field.type, _DELIMITED)
            decode = self._nested if field.is_nested else self._last_values
            arrays.append(
                decode(field, fields.where(np.flatnonzero(fields.tags == tag)), length)
            )
        return arrays

    def _nested(self, field: Field, matches: _Fields, length: int) -> pa.Array:
        counts = np.bincount(matches.rows, minlength=length)
        if not field.repeated:
            return _build_struct_array(
                field.type, self.members(field.type, matches, length), counts == 0
            )
        elements = matches._replace(rows=np.arange(len(matches.rows)))
        values = _build_struct_array(
            field.type, self.members(field.type, elements, len(matches.rows))
        )
        offsets = np.append(0, counts.cumsum())
        return pa.ListArray.from_arrays(offsets, values, mask=pa.array(counts == 0))

    def _last_values(self, field: Field, matches: _Fields, length: int) -> pa.Array:
        """Return the last value of a scalar field for each row, or null if it is unset."""
        if field.symbols:
            enum_numbers = [
                number for number, symbol in enumerate(field.symbols) if symbol
            ]
            matches = matches.where(np.isin(matches.numbers % 2**32, enum_numbers))
        last_matches = matches.where(np.diff(matches.rows, append=-1) != 0)
        indexes = np.full(length, -1)
        indexes[last_matches.rows] = np.arange(len(last_matches.rows))
        return self._values(field, last_matches).take(
            pa.array(indexes, mask=indexes < 0)
        )

    def _values(self, field: Field, matches: _Fields) -> pa.Array:
        match field.type:
            case "float":
                return pa.array(
                    self.data[matches.starts[:, None] + np.arange(4)].view("<f4")[:, 0]
                )
            case "uint64":
                return pa.array(matches.numbers.view(np.uint64)).cast(pa.string())
            case "uint32":
                return pa.array(matches.numbers % 2**32)
            case "int32":
                return pa.array(matches.numbers.astype(np.int32))
            case "enum":
                return pa.array(field.symbols).take(matches.numbers % 2**32)
        return self._texts(matches.starts, matches.ends)

    def _texts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Decode strings by splitting at each start and end offset and taking every other slice."""
        offsets = np.append(0, np.column_stack([starts, ends]))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        raw_values = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )[1::2]
        try:
            return raw_values.cast(pa.string())
        except pa.ArrowInvalid:
            decoded = pa.array(
                [value.decode(errors="replace") for value in raw_values.to_pylist()]
            )
            is_invalid_utf8 = np.asarray(decoded.cast(pa.large_binary())) != np.asarray(
                raw_values
            )
            self.faults.extend(starts[is_invalid_utf8])
            return decoded

    def _fields_within(self, messages: _Fields) -> _Fields:
        """Parse the fields of each message, stopping at its first malformed field."""
        field_batches = [messages.where(np.arange(0))]
        open_groups = defaultdict(list)
        active = np.flatnonzero(messages.starts < messages.ends)
        offsets = messages.starts[active]
        while len(active):
            fields = self._fields_at(offsets, messages.rows[active])
            limits = messages.ends[active]
            in_group = _track_group_nesting(open_groups, active, fields.tags)
            has_more = fields.ends < limits
            is_valid = has_more | ((fields.ends == limits) & ~in_group)
            self.faults.extend(offsets[~is_valid])
            field_batches.append(fields.where(is_valid & ~in_group))
            active = active[has_more]
            offsets = fields.ends[has_more]
        fields = _Fields(*map(np.concatenate, zip(*field_batches)))
        return fields.where(np.argsort(fields.starts, kind="stable"))

    def _fields_at(self, at: np.ndarray, rows: np.ndarray) -> _Fields:
        """Parse the fields at offsets `at`. Malformed fields get an out-of-bounds end offset."""
        tags, tag_ends = self._varints(at)
        numbers, varint_ends = self._varints(tag_ends)
        wire_type = tags & 7
        out_of_bounds = len(self.data)
        starts = np.where(
            (wire_type == _VARINT) | (wire_type == _DELIMITED), varint_ends, tag_ends
        )
        delimited_size = np.minimum(numbers.view(np.uint64), out_of_bounds).view(
            np.int64
        )
        fixed_size = np.array(
            [_FIXED_SIZES.get(code, out_of_bounds) for code in range(8)]
        )[wire_type]
        ends = starts + np.where(wire_type == _DELIMITED, delimited_size, fixed_size)
        has_field_number = (tags >= 8) & (tags < 2**32)
        return _Fields(
            rows, starts, np.where(has_field_number, ends, out_of_bounds), tags, numbers
        )

    def _varints(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the varints at `at` and their end offsets (out of bounds if unterminated)."""
        first_byte = self.data.take(at, mode="clip").astype(np.int64)
        numbers = first_byte & 0x7F
        ends = at + 1
        pending = np.flatnonzero(first_byte >= 0x80)
        for shift in range(7, 64, 7):
            if not len(pending):
                break
            byte = self.data.take(ends[pending], mode="clip").astype(np.int64)
            numbers[pending] |= (byte & 0x7F) << shift
            ends[pending] += 1
            pending = pending[byte >= 0x80]
        ends[pending] = len(self.data)
        return numbers, ends


def _track_group_nesting(
    open_groups: dict, message_indexes: np.ndarray, tags: np.ndarray
) -> np.ndarray:
    """Update `open_groups` and return whether each message is inside a group.

    Groups are a deprecated form of nesting that no layout declares.
    """
    for i in np.flatnonzero((tags & 7 == _GROUP_START) | (tags & 7 == _GROUP_END)):
        stack = open_groups[message_indexes[i]]
        if stack[-1:] == [tags[i] - 1]:
            stack.pop()
        else:
            # An unmatched end tag is never popped, so its message is rejected as malformed.
            stack.append(tags[i])
    return np.isin(
        message_indexes, [index for index, stack in open_groups.items() if stack]
    )


def _build_struct_array(
    layout: Message, field_arrays: list[pa.Array], null_mask: np.ndarray | None = None
) -> pa.Array:
    mask = None if null_mask is None else pa.array(null_mask)
    return pa.StructArray.from_arrays(
        field_arrays, [field.name for field in layout], mask=mask
    )
