"""Places of secrets and personal data against plain regular expressions, on random made-up strings."""

import hashlib
import random
import re

from carelake.llm import pii, secrets

SECRETS = {
    "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
               lambda m: len(m[2]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


def digits(m: re.Match) -> str:
    return re.sub("[^0-9]", "", m[0])


def passes_luhn(number: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(number)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
}


def by_hand(text: str, rules: dict) -> list[tuple[str, int, int]]:
    return [(kind, *m.span()) for kind, (pattern, passes) in rules.items() for m in re.finditer(pattern, text) if passes(m)]


def digest(spans: list[tuple[str, int, int]]) -> str:
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def random_texts(parts: list[str], n: int) -> list[str]:
    rnd = random.Random(7)
    return ["".join(rnd.choices(parts, k=rnd.randint(0, 25))) for _ in range(n)]


def reported(spark, report, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    return {r["doc_id"]: r["base_sha256"] for r in report(docs).collect()}


def test_personal_data(spark):
    texts = random_texts(["1", "25", "4111 1111", "1111-1111", "0000", ".", ".", "@", "@", "-", " ", "+", "+4", "(", ")", "a",
                          "B.c", "é", "😀", "\n", "%", "://", "10.0.0.1"], 20_000)
    found = reported(spark, pii.personal_data_report, texts)
    wrong = [t for i, t in enumerate(texts) if found[i] != digest(by_hand(t, PERSONAL))]
    assert not wrong, wrong[:3]


def test_secrets(spark):
    texts = random_texts(["token", "API_KEY", "apikey", "PassWord", "=", ":", " ", "\"", "'", "AKIA", "ABCDEFGH12", "deadbeef",
                          "0123", "x.y/z+", "é", "😀", "\n", "secret", "=abcdef", "Zq"], 4_000)
    found = reported(spark, secrets.secrets_report, texts)
    kinds = list(SECRETS)
    wrong = [t for i, t in enumerate(texts)
             if found[i] != digest(sorted(by_hand(t, SECRETS), key=lambda s: (s[1], kinds.index(s[0]))))]
    assert not wrong, wrong[:3]
