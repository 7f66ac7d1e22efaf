"""Reference decoder for a message layout, built on the standard Protocol Buffers runtime."""

from collections.abc import Callable

from google.protobuf import descriptor_pb2, descriptor_pool, message_factory
from google.protobuf.message import DecodeError

from snapflow.schemas import Field, Message

_FieldDescriptorProto = descriptor_pb2.FieldDescriptorProto


def make_reference_decoder(layout: Message) -> Callable[[bytes], dict | None]:
    """Build a decoder that returns a dict without unset fields, or None for malformed bytes."""
    file_proto = descriptor_pb2.FileDescriptorProto(name="feed.proto")
    _populate_descriptor(layout, file_proto.message_type.add(name="Feed"))
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    feed_class = message_factory.GetMessageClass(pool.FindMessageTypeByName("Feed"))

    def decode(payload: bytes) -> dict | None:
        try:
            return _message_to_dict(feed_class.FromString(payload), layout)
        except (DecodeError, UnicodeDecodeError):
            return None

    return decode


def _populate_descriptor(
    layout: Message, message_proto: descriptor_pb2.DescriptorProto
) -> None:
    for field in layout:
        label = (
            _FieldDescriptorProto.LABEL_REPEATED
            if field.repeated
            else _FieldDescriptorProto.LABEL_OPTIONAL
        )
        field_proto = message_proto.field.add(
            name=field.name, number=field.number, label=label
        )
        if field.is_nested:
            field_proto.type, field_proto.type_name = (
                _FieldDescriptorProto.TYPE_MESSAGE,
                f"Of_{field.name}",
            )
            _populate_descriptor(
                field.type, message_proto.nested_type.add(name=field_proto.type_name)
            )
        elif field.symbols:
            field_proto.type, field_proto.type_name = (
                _FieldDescriptorProto.TYPE_ENUM,
                f"Of_{field.name}",
            )
            numbered_symbols = enumerate(field.symbols)
            enum_values = [
                {"name": name, "number": number}
                for number, name in numbered_symbols
                if name
            ]
            message_proto.enum_type.add(name=field_proto.type_name, value=enum_values)
        else:
            field_proto.type = _FieldDescriptorProto.Type.Value(
                f"TYPE_{field.type.upper()}"
            )


def _message_to_dict(message, layout: Message) -> dict:
    present_fields = {
        descriptor.name: value for descriptor, value in message.ListFields()
    }
    document = {}
    for field in layout:
        if (value := present_fields.get(field.name)) is not None:
            items = [
                _value(item, field) for item in (value if field.repeated else [value])
            ]
            document[field.name] = items if field.repeated else items[0]
    return document


def _value(value, field: Field):
    if field.is_nested:
        return _message_to_dict(value, field.type)
    if field.symbols:
        return field.symbols[value]
    if isinstance(value, bytes):
        return value.decode()
    return str(value) if field.type == "uint64" else value
