"""Convert MessagePack and pickle files to JSON for Spark to parse natively. Runs on executors."""

import io
import json
import pickle
import struct

# MessagePack type bytes, mapped to constants and to struct formats for numbers and length prefixes.
_CONSTANTS = {0xC0: None, 0xC2: False, 0xC3: True}
_NUMBERS = dict(zip(range(0xCA, 0xD4), (f">{code}" for code in "fdBHIQbhiq")))
_SIZED = {
    **dict(zip(range(0xC4, 0xC7), (("bytes", f">{code}") for code in "BHI"))),
    **dict(zip(range(0xC7, 0xCA), (("extension", f">{code}") for code in "BHI"))),
    **dict(zip(range(0xD9, 0xDC), (("text", f">{code}") for code in "BHI"))),
    **dict(zip(range(0xDC, 0xDE), (("array", f">{code}") for code in "HI"))),
    **dict(zip(range(0xDE, 0xE0), (("map", f">{code}") for code in "HI"))),
}


def unpack_messagepack(payload: bytes) -> object:
    """Decode a single MessagePack value. Fallback for executors without the `msgpack` package."""
    # Append a sentinel byte so the final stream position reveals any read past the end.
    stream = io.BytesIO(payload + b"\xc1")
    read = stream.read

    def read_number(fmt: str):
        return struct.unpack(fmt, read(struct.calcsize(fmt)))[0]

    def read_value():
        tag = read(1)[0]
        if 0xA0 <= tag < 0xC0:
            return read(tag - 0xA0).decode()
        if tag < 0x80 or tag >= 0xE0:
            return tag if tag < 0x80 else tag - 0x100
        if tag in _NUMBERS:
            return read_number(_NUMBERS[tag])
        if tag in _CONSTANTS:
            return _CONSTANTS[tag]
        if tag < 0xA0:
            kind, size = "map" if tag < 0x90 else "array", tag & 0x0F
        elif 0xD4 <= tag <= 0xD8:
            kind, size = "extension", 1 << (tag - 0xD4)
        else:
            kind, size = _SIZED[tag][0], read_number(_SIZED[tag][1])
        if kind == "map":
            return {read_value(): read_value() for _ in range(size)}
        if kind == "array":
            return [read_value() for _ in range(size)]
        return (
            read(size).decode()
            if kind == "text"
            else read(size + (kind == "extension"))
        )

    try:
        content = read_value()
    except (LookupError, UnicodeDecodeError, struct.error) as error:
        raise ValueError("cut off or not MessagePack") from error
    if stream.tell() != len(payload):
        raise ValueError("cut off or followed by more data")
    return content


class _RestrictedUnpickler(pickle.Unpickler):
    """An unpickler for plain data only. Rejects every class or function before it is imported."""

    def find_class(self, module: str, name: str):
        raise pickle.UnpicklingError(f"refused: names {module}.{name}")


def unpickle(payload: bytes, trusted: bool = False) -> object:
    """Unpickle a single value. Code references, as in a pandas DataFrame, require `trusted`."""
    stream = io.BytesIO(payload)
    content = (pickle.Unpickler if trusted else _RestrictedUnpickler)(stream).load()
    if stream.read(1):
        raise ValueError("followed by more data")
    if hasattr(content, "convert_dtypes"):
        # pandas stores integer columns with nulls as floats and NaN; restore integers and None.
        rows = content.convert_dtypes().to_numpy(dtype=object, na_value=None).tolist()
        columns = list(content.columns)
        return [dict(zip(columns, row)) for row in rows]
    return content


def make_json_converter(trusted: bool):
    """Build a converter from (file kind, bytes) to (text bytes, error). Text passes through."""
    decoders = {
        "msgpack": unpack_messagepack,
        "pickle": lambda data: unpickle(data, trusted),
    }
    try:
        import msgpack

        decoders["msgpack"] = lambda data: msgpack.unpackb(data, strict_map_key=False)
    except ImportError:
        pass
    encoder = json.JSONEncoder(
        ensure_ascii=False, skipkeys=True, default=str, separators=(",", ":")
    )

    def convert(kind: str, payload: bytes) -> tuple[bytes | None, str | None]:
        if kind not in decoders:
            return payload, None
        try:
            return (
                encoder.encode(decoders[kind](payload)).encode(errors="replace"),
                None,
            )
        except Exception as error:
            # Corrupt input can make a decoder raise almost any exception.
            return None, f"{type(error).__name__}: {str(error)!a}"

    return convert
