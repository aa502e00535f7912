"""Secret detection rules: regex patterns with a minimum length and entropy for the secret value."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """A rule whose `pattern` must be valid in both Python and RE2. `group` captures the secret; 0 is the full match."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    min_entropy: float = 0.0

    @property
    def version(self) -> str:
        """The rule's ID in the scan cache. It changes with the definition, so an edited rule is rerun on every blob."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield the match span and secret span of each leftmost, non-overlapping match that meets the thresholds."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            secret = match[self.group] or ""
            if len(secret) >= self.min_length and (
                not self.min_entropy or _shannon_entropy(secret) >= self.min_entropy
            ):
                yield *match.span(), *match.span(self.group)


def _shannon_entropy(secret: str) -> float:
    """Return the Shannon entropy in bits per character."""
    return -sum(
        n / len(secret) * math.log2(n / len(secret)) for n in Counter(secret).values()
    )


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Published key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:-?[^-])*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule(
        "jwt", r"\beyJ[A-Za-z0-9_-]{8,500}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    SecretRule(
        "github",
        r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})",
        min_entropy=3.0,
    ),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{20,}", min_entropy=3.0),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}", min_entropy=3.0),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}", min_entropy=3.0),
    SecretRule(
        "bearer",
        r"\b[Bb]earer\x20+([A-Za-z0-9._~+/-]{20,}=*)",
        group=1,
        min_entropy=3.5,
    ),
    SecretRule(
        "url_password",
        r"://[A-Za-z0-9._%+-]+:([^\x00-\x20:/@]+)@[A-Za-z0-9]",
        min_length=6,
        group=1,
    ),
)
RULES = (*BASE_RULES, *FORMAT_RULES)
