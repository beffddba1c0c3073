"""Incrementally decode UTF-8 chunks that may end in the middle of a character."""

# The valid range for each remaining byte of the current character.
DecoderState = tuple[range, ...]

_CONTINUATION_BYTES = range(0x80, 0xC0)

# Decoder state after each lead byte, per the Unicode standard's well-formed byte sequences.
_STATE_BY_LEAD_BYTE: dict[int, DecoderState] = {
    **dict.fromkeys(range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    0xE0: (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    **dict.fromkeys(range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    0xED: (range(0x80, 0xA0), _CONTINUATION_BYTES),
    **dict.fromkeys(range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    0xF0: (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    **dict.fromkeys(
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    0xF4: (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}


class IncrementalUtf8Decoder:
    """Emits each character as soon as it is complete. Invalid bytes are replaced with U+FFFD."""

    def __init__(self) -> None:
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Return the characters completed by `chunk`, buffering any trailing partial character."""
        data = self._held + chunk
        state: DecoderState = ()
        pending_length = 0
        # UTF-8 is self-synchronising, so the last three bytes are enough to determine the state.
        for byte in data[-3:]:
            if state and byte in state[0]:
                state = state[1:]
                pending_length = pending_length + 1
            else:
                state = _STATE_BY_LEAD_BYTE.get(byte, ())
                pending_length = 1
        complete_length = len(data) - pending_length if state else len(data)
        self._held = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def close(self) -> str:
        """End the stream, replacing any truncated character with U+FFFD."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
