"""An incremental UTF-8 decoder for byte chunks that may end mid-character."""

_BETWEEN, _NEEDS_1, _NEEDS_2, _NEEDS_3, _AFTER_E0, _AFTER_ED, _AFTER_F0, _AFTER_F4 = (
    range(8)
)

# The well-formed byte sequences of the Unicode standard as (state, lowest byte, highest byte, next state).
_TRANSITION_RANGES = [
    (_BETWEEN, 0xC2, 0xDF, _NEEDS_1),
    (_BETWEEN, 0xE0, 0xE0, _AFTER_E0),
    (_BETWEEN, 0xE1, 0xEC, _NEEDS_2),
    (_BETWEEN, 0xED, 0xED, _AFTER_ED),
    (_BETWEEN, 0xEE, 0xEF, _NEEDS_2),
    (_BETWEEN, 0xF0, 0xF0, _AFTER_F0),
    (_BETWEEN, 0xF1, 0xF3, _NEEDS_3),
    (_BETWEEN, 0xF4, 0xF4, _AFTER_F4),
    (_AFTER_E0, 0xA0, 0xBF, _NEEDS_1),
    (_AFTER_ED, 0x80, 0x9F, _NEEDS_1),
    (_AFTER_F0, 0x90, 0xBF, _NEEDS_2),
    (_AFTER_F4, 0x80, 0x8F, _NEEDS_2),
    (_NEEDS_3, 0x80, 0xBF, _NEEDS_2),
    (_NEEDS_2, 0x80, 0xBF, _NEEDS_1),
    (_NEEDS_1, 0x80, 0xBF, _BETWEEN),
]
_TRANSITIONS = {
    (state, byte): next_state
    for state, low, high, next_state in _TRANSITION_RANGES
    for byte in range(low, high + 1)
}


class Utf8StreamDecoder:
    """Emit each character as soon as its last byte arrives. Ill-formed bytes are replaced with U+FFFD."""

    def __init__(self):
        self._state, self._held = _BETWEEN, b""

    def feed(self, data: bytes) -> str:
        """Decode a chunk and return the completed characters, buffering any incomplete trailing sequence."""
        # An incomplete sequence is at most three bytes long, so the state machine only needs the last three.
        state, num_pending = (
            (self._state, len(self._held)) if len(data) <= 3 else (_BETWEEN, 0)
        )
        for byte in data[-3:]:
            if (state, byte) not in _TRANSITIONS:
                state, num_pending = _BETWEEN, 0
            state = _TRANSITIONS.get((state, byte), _BETWEEN)
            num_pending = 0 if state == _BETWEEN else num_pending + 1
        data = self._held + data
        num_ready = len(data) - num_pending
        self._state, self._held = state, data[num_ready:]
        return data[:num_ready].decode(errors="replace")

    def finish(self) -> str:
        """Flush and reset the decoder. Return U+FFFD if the stream ended mid-character, otherwise an empty string."""
        remainder = self._held.decode(errors="replace")
        self._state, self._held = _BETWEEN, b""
        return remainder
