"""A bounded memory of encoded words."""

from __future__ import annotations

from collections.abc import Callable


class WordCache:
    """Codes of words, in two generations of at most ``size`` words each.

    A full young generation becomes the old one; words of the old one that are
    asked for again move back. Frequent words so stay, rare ones go.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], size: int = 400_000):
        self.encode, self.size = encode, size
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def codes(self, texts: list[list[str]]) -> list[bytes]:
        """The joined codes of each text's words."""
        if len(self.young) > self.size:
            self.old, self.young = self.young, {}
        missing = set().union(*texts).difference(self.young)
        new = []
        for word in missing:
            code = self.old.get(word)
            if code is None:
                new.append(word)
            else:
                self.young[word] = code
        self.young.update(zip(new, self.encode(new)))
        return [b"".join(map(self.young.__getitem__, words)) for words in texts]
