"""Replacing personal data in texts by surrogates of the same kind.

E-mail and network addresses, telephone, card, account and insurance numbers,
secrets and names are found by pattern.  A name is told by a title or a common first
name; its parts are then replaced wherever its document repeats them.  Each value
gets a surrogate derived from it with a secret key: the same value is replaced in the
same way everywhere, and without the key the original cannot be recovered.
Surrogates keep the format, and names keep their gender and script.

Two different values must not get the same surrogate.  Numbers, addresses and
secrets are permuted within all values of their format, so they can't clash, however
many of them occur.  Names and values with unusual letters are checked over the whole
corpus, also against the values that occur in it; those that clash are derived again,
each time from more choices, until none does.
"""

from __future__ import annotations

import re
import secrets
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.work import documents, small_side, stored

#: Forms of address by the gender they tell.
TITLES = {
    "f": ["Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа", "г-жа"],
    "m": ["Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "господин", "г-н"],
    "n": ["Dr", "Prof", "Professor", "Doctor", "доктор", "профессор"],
}
#: Common first names, which tell a name without a title.
GIVEN_NAMES = {
    "f": ["Alice", "Amanda", "Amy", "Andrea", "Angela", "Anna", "Anne", "Barbara", "Carmen", "Carol", "Catherine",
          "Charlotte", "Christine", "Deborah", "Elizabeth", "Emily", "Emma", "Helen", "Isabelle", "Jane", "Jennifer",
          "Jessica", "Karen", "Katharina", "Laura", "Linda", "Lisa", "Lucy", "Margaret", "Maria", "Marie", "Mary",
          "Michelle", "Nancy", "Patricia", "Rachel", "Rebecca", "Sabine", "Sandra", "Sarah", "Sophie", "Susan"],
    "m": ["Alexander", "Andrew", "Anthony", "Antonio", "Benjamin", "Brian", "Carlos", "Charles", "Christopher", "Daniel",
          "David", "Edward", "François", "Frank", "George", "Hans", "Henry", "Jack", "James", "Jean", "John", "Jose",
          "Joseph", "Juan", "Kevin", "Klaus", "Luis", "Manuel", "Michael", "Patrick", "Peter", "Philippe", "Pierre",
          "Richard", "Robert", "Stefan", "Steven", "Thomas", "Timothy", "William", "Wolfgang"],
}
#: First names by script and gender.
FIRST_NAMES = {
    ("latin", "f"): ["Alma", "Berta", "Clara", "Dina", "Elena", "Flora", "Greta", "Hanna", "Irma", "Julia",
                     "Klara", "Laura", "Marta", "Nina", "Olga", "Paula", "Rita", "Sara", "Tina", "Vera"],
    ("latin", "m"): ["Albert", "Bruno", "Conrad", "David", "Emil", "Felix", "Georg", "Hugo", "Ivan", "Jonas",
                     "Karl", "Leo", "Martin", "Noel", "Oscar", "Paul", "Robert", "Simon", "Tomas", "Victor"],
    ("cyrillic", "f"): ["Анна", "Вера", "Галина", "Дарья", "Елена", "Зоя", "Ирина", "Лидия", "Мария", "Нина"],
    ("cyrillic", "m"): ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Лев", "Павел"],
    ("latin", "n"): ["Alex", "Andy", "Charlie", "Chris", "Jo", "Kim", "Mika", "Noa", "Robin", "Sascha"],
    ("cyrillic", "n"): ["Валя", "Женя", "Саша", "Шура"],
}
#: Syllables that family names are made of, and the endings that close them.
SYLLABLES = {"latin": ["ba", "den", "fal", "gor", "hol", "kam", "lin", "mar", "nor", "pel", "ros", "sten",
                       "tor", "val", "wes", "zan"],
             "cyrillic": ["ба", "вол", "гор", "дем", "жар", "зим", "кор", "лан", "мир", "нов", "пет", "род",
                          "сол", "тар", "фед", "чер"]}
ENDINGS = {("latin", "f"): ["er", "man", "sen", "ton"], ("latin", "m"): ["er", "man", "sen", "ton"],
           ("latin", "n"): ["er", "man", "sen", "ton"], ("cyrillic", "f"): ["ова", "ева", "ина"],
           ("cyrillic", "m"): ["ов", "ев", "ин"], ("cyrillic", "n"): ["енко", "ян", "их"]}

_NAME = r"[^\W\d_a-zß-öø-ÿа-я][^\W\d_]+(?:-[^\W\d_]+)?"
_TITLE = "|".join(re.escape(t) for names in TITLES.values() for t in names)
_GIVEN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
#: Labels of secrets, with what may follow in the same word.
_LABEL = r"(?:password|passwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key)(?:[_-][a-z]+)*"
PATTERNS = {
    "email": r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}",
    "secret": rf"(?P<lead>(?i:{_LABEL})[\"']?\s?[=:]\s?[\"']?)[^\s\"',;]{{6,}}",
    "access": r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "ip6": r"(?<![\w:])(?=[\da-fA-F:]*\d)(?:(?:[\da-fA-F]{1,4}:){7}[\da-fA-F]{1,4}"
           r"|(?:[\da-fA-F]{1,4}:){1,6}(?::[\da-fA-F]{1,4}){1,6})(?![\w:])",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\w.+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?|\(\d{2,4}\)[ .-]?|\d{3}[ .-])"
             r"\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)",
    "name": rf"\b(?P<title>{_TITLE})\b(?P<gap>\.?[ ])(?P<first>{_NAME}[ ])?(?P<last>{_NAME})",
    "person": rf"\b(?P<given>{_GIVEN})[ ](?P<family>{_NAME})",
}
_FIND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
#: Every entity holds a digit or an @, a label of a secret, or a title or first name.
_DIGIT = re.compile(r"[@\d]")
_SECRET = re.compile(rf"(?i:{_LABEL})[\"']?\s?[=:]")
_LABELS = ("password", "passwd", "secret", "token", "key")
_INITIALS = "".join(sorted({name[0] for name in f"{_TITLE}|{_GIVEN}".split("|")}))
_NAMED = re.compile(rf"\b(?=[{_INITIALS}])(?:{_TITLE}|{_GIVEN})\b")


def may_hold_entities(text: str) -> bool:
    """A quick test that most texts fail."""
    if _DIGIT.search(text) or _NAMED.search(text):
        return True
    small = text.lower()
    return any(label in small for label in _LABELS) and _SECRET.search(text) is not None


def entities(text: str | None) -> Iterator[tuple[int, int, str, str]]:
    """``(start, end, kind, value)`` of every value to replace, in order.

    ``value`` is the form that all spellings of one entity share: digits without
    separators, addresses in lower case, names without capitals inside.  A name gives
    a value per part, and so does each capitalized repeat of a part.
    """
    if not text or not may_hold_entities(text):
        return
    found = list(_patterned(text))
    names: dict[str, list[tuple[int, str, str]]] = {}
    for start, _, kind, value in found:
        if kind.startswith(("first", "last")):
            # Half of a double name stands for the whole.
            for part in {value.lower(), *value.lower().split("-")}:
                names.setdefault(part, []).append((start, kind, value))
    if names:
        found = sorted(found + list(_repeats(text, found, names)))
    yield from found


def _repeats(text: str, found: list[tuple[int, int, str, str]],
             names: dict[str, list[tuple[int, str, str]]]) -> Iterator[tuple[int, int, str, str]]:
    """Parts of ``names`` outside of what is ``found``.  Of several people with
    one name the last one mentioned before is meant."""
    parts = "|".join(re.escape(n) for n in sorted(names, key=len, reverse=True))
    at = 0
    for m in re.finditer(rf"\b(?:{parts})\b", text, re.IGNORECASE):
        while at < len(found) and found[at][1] <= m.start():
            at += 1
        if not m[0][0].isupper() or at < len(found) and found[at][0] < m.end():
            continue
        people = names.get(m[0].lower())
        if people:
            place = bisect_left(people, m.start(), key=lambda person: person[0])
            yield m.start(), m.end(), *people[max(place - 1, 0)][1:]


def _patterned(text: str) -> Iterator[tuple[int, int, str, str]]:
    """The entities that a pattern tells."""
    for m in _FIND.finditer(text):
        kind, start = m.lastgroup, m.start()
        kind = next(k for k in PATTERNS if m[k] is not None)
        if kind == "name":
            gender = next(g for g, titles in TITLES.items() if m["title"] in titles)
            if m["first"]:
                yield m.start("first"), m.end("first") - 1, f"first-{gender}", m["first"][:-1].capitalize()
            yield m.start("last"), m.end("last"), f"last-{gender}", m["last"].capitalize()
            continue
        if kind == "person":
            gender = "f" if m["given"] in GIVEN_NAMES["f"] else "m"
            yield m.start("given"), m.end("given"), f"first-{gender}", m["given"]
            yield m.start("family"), m.end("family"), f"last-{gender}", m["family"].capitalize()
            continue
        if kind == "secret":
            start = m.end("lead")
        value = text[start:m.end()]
        if kind == "phone":
            digits = re.sub(r"\D", "", value)
            if not 9 <= len(digits) <= 15:
                continue
            value = digits
        elif kind in ("card", "ssn"):
            value = re.sub(r"\D", "", value)
        elif kind == "iban":
            value = value.replace(" ", "")
        elif kind in ("email", "ip6"):
            value = value.lower()
        yield start, m.end(), kind, value


def _numbers(key: bytes, *parts: object) -> Iterator[int]:
    """An endless keyed stream of 32-bit numbers."""
    text = "\0".join(map(str, parts)).encode("utf-8", "surrogatepass")
    block = 0
    while True:
        data = blake2b(block.to_bytes(8) + text, key=key).digest()
        yield from (int.from_bytes(data[i:i + 4]) for i in range(0, 64, 4))
        block += 1


def permuted(key: bytes, name: str, places: list[int], sizes: list[int]) -> list[int]:
    """Other digits for ``places``, each below its size.

    This is a keyed permutation of all such lists without a fixed point: different
    lists get different results, and none stays as it is.  The list is read as
    one number, which a Feistel network shuffles, moves one on and shuffles back.
    """
    total = value = 0
    for place, size in zip(places, sizes):
        total, value = (total or 1) * size, value * size + place
    half = max((total - 1).bit_length() + 1 >> 1, 1)
    low = (1 << half) - 1

    def mixed(number: int, turn: int) -> int:
        data = blake2b(f"{name} {total} {turn} {number}".encode("utf-8", "surrogatepass"), key=key, digest_size=32)
        return int.from_bytes(data.digest() * (half // 256 + 1)) & low

    def shuffled(number: int, turns: range) -> int:
        while True:  # again until the number is in range
            left, right = number >> half, number & low
            for turn in turns:
                left, right = right, left ^ mixed(right, turn)
            number = right << half | left  # swapped, so that the turns in reverse undo it
            if number < total:
                return number

    if total > 1:
        value = shuffled((shuffled(value, range(8)) + 1) % total, range(7, -1, -1))
    out = []
    for size in reversed(sizes):
        value, place = divmod(value, size)
        out.append(place)
    return out[::-1]


_CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _alike(key: bytes, kind: str, text: str, classes: tuple[str, ...] = _CLASSES) -> str:
    """Other characters of the same classes: digits, capital and small letters.
    Unusual letters give usual ones, and choose a permutation of their own."""
    own = [next((c for c in classes if char in c), _CLASSES[1 + char.isupper()] if char.isalpha() else "") for char in text]
    places = [c.index(char) if char in c else ord(char) % len(c) for char, c in zip(text, own) if c]
    odd = "".join(char for char, c in zip(text, own) if char not in c)
    shape = "".join(str(classes.index(c)) if c in classes else char for char, c in zip(text, own))
    new = iter(permuted(key, f"{kind} {shape} {odd}", places, [len(c) for c in own if c]))
    return "".join(c[next(new)] if c else char for char, c in zip(text, own))


def _luhn(digits: str) -> int:
    """Check sum of a card number; valid ones have 0."""
    own = [int(d) for d in reversed(digits)]
    return sum(own[::2] + [2 * d - 9 * (d > 4) for d in own[1::2]]) % 10


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement of ``value`` (as :func:`entities` gives it)."""
    if kind == "email":
        user, _, host = value.partition("@")
        ending = host.rpartition(".")[2]
        ending = ending if ending in ("com", "net", "org") else "com"
        return f"{_alike(key, kind, user)}{_more(key, value, attempt)}@{_alike(key, 'host', host)}.example.{ending}"
    if kind == "ip":
        ranges = {1: (0, 10), 2: (10, 90), 3: (100, 156)}
        parts = [(int(part), *ranges[len(part)]) for part in value.split(".")]
        new = permuted(key, f"ip {[low for _, low, _ in parts]}", [n - low for n, low, _ in parts],
                       [size for *_, size in parts])
        return ".".join(str(n + low) for n, (_, low, _) in zip(new, parts))
    if kind == "ip6":
        return _alike(key, kind, value, ("0123456789abcdef",))
    if kind == "iban":
        new = _alike(key, kind + value[:2], value[4:])
        number = int("".join(str(int(c, 36)) for c in new + value[:2] + "00"))
        return f"{value[:2]}{98 - number % 97:02}{new}"
    if kind == "access":
        return value[:4] + _alike(key, kind, value[4:])
    if kind == "card":
        new = value[0] + _alike(key, kind + value[0], value[1:-1])
        return next(c for c in (new + str(d) for d in range(10)) if _luhn(c) == _luhn(value))
    if kind == "phone":
        return value[:1] + _alike(key, kind + value[:1], value[1:])
    numbers = _numbers(key, kind, value, attempt)
    if kind.startswith(("first", "last")):
        script = "cyrillic" if re.search("[а-яё]", value.lower()) else "latin"
        part, gender = kind.split("-")
        if part == "first" and not attempt:
            names = FIRST_NAMES[script, gender]
            name = names[next(numbers) % len(names)]
        else:
            ending = FIRST_NAMES if part == "first" else ENDINGS
            syllables, last = SYLLABLES[script], ending[script, gender]
            parts = [syllables[next(numbers) % len(syllables)] for _ in range(2 + attempt // 4)]
            name = "".join(parts) + last[next(numbers) % len(last)].lower()
        return name.capitalize()
    return _alike(key, kind, value) + _more(key, value, attempt)


def _more(key: bytes, value: str, attempt: int) -> str:
    """Letters that tell apart what clashed before."""
    numbers = _numbers(key, "more", value, attempt)
    return "".join(_CLASSES[1][next(numbers) % 26] for _ in range(attempt))


def may_clash(kind: str, value: str) -> bool:
    """Whether a value's surrogate has to be checked against others."""
    return kind.startswith(("first", "last")) or not value.isascii()


def dressed(new: str, kind: str, old: str) -> str:
    """``new`` as ``old`` was written: the separators of a number, the capitals of a name."""
    if kind.startswith(("first", "last")):
        return new.upper() if old.isupper() else new
    if kind not in ("card", "ssn", "phone", "iban"):
        return new
    characters = iter(new)
    return "".join(next(characters) if c.isalnum() else c for c in old)


def rewrite(text: str | None, key: bytes, attempts: dict[tuple[str, str], int]) -> tuple[str | None, int]:
    """The text with surrogates and how many values were replaced."""
    out, at, count = [], 0, 0
    for start, end, kind, value in entities(text):
        new = surrogate(key, kind, value, attempts.get((kind, value), 0))
        out += [text[at:start], dressed(new, kind, text[start:end])]
        at, count = end, count + 1
    return ("".join(out) + text[at:], count) if count else (text, 0)


VALUES = "doc_id long, kind string, value string"


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = {(doc.as_py(), kind, value) for doc, text in zip(*batch.columns)
                 for _, _, kind, value in entities(text.as_py()) if may_clash(kind, value)}
        columns = list(zip(*found)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                                          pa.array(columns[2], pa.string())], names=["doc_id", "kind", "value"])


def clashing_values(values: DataFrame, key: bytes) -> DataFrame:
    """``(kind, value, attempt)`` of the values whose first surrogate another
    value has, with the first attempt that clashes with nothing.

    ``values`` holds distinct ``(kind, value)``.  Of values with one surrogate
    the one that had it first keeps it.
    """
    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [surrogate(key, *(v.as_py() for v in row)) for row in zip(*batch.columns)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(new, pa.string())],
                                             names=["kind", "value", "attempt", "new"])

    held = None
    waiting = values.select("kind", "value", F.lit(0).alias("attempt"))
    taken = values.select("kind", F.col("value").alias("new"))
    while True:
        tried = waiting.mapInArrow(derive, "kind string, value string, attempt int, new string")
        held = stored(tried if held is None else held.unionByName(tried), "surrogates")
        owners = held.groupBy("kind", "new").agg(F.min(F.struct("attempt", "value")).alias("owner"))
        clash = (held.join(owners, ["kind", "new"])
                 .where(F.struct("attempt", "value") != F.col("owner")).select("kind", "value", "attempt")
                 .unionByName(held.join(taken, ["kind", "new"], "left_semi").select("kind", "value", "attempt"))
                 .distinct())
        clash = stored(clash, "clashes")
        if clash.isEmpty():
            return held.where("attempt > 0").select("kind", "value", "attempt")
        held = held.join(clash, ["kind", "value"], "left_anti")
        waiting = clash.select("kind", "value", (F.col("attempt") + 1).alias("attempt"))


def pseudonymized(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """``(doc_id, text, n_replaced)`` of every document.

    Texts without personal data, and null texts, are unchanged.  Documents with
    the same ``key`` (up to 64 bytes) get the same surrogates; without one a new
    key is drawn for this call.  Documents without an id take each value's first
    surrogate, unchecked.
    """
    key = key or secrets.token_bytes(32)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = stored(texts.mapInArrow(_values, VALUES), "personal-data")
    again = clashing_values(found.select("kind", "value").distinct(), key)
    by_document = stored(found.join(again, ["kind", "value"]).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_set(F.struct("kind", "value", "attempt")).alias("attempts")), "second-surrogates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [rewrite(text.as_py(), key, {(a["kind"], a["value"]): a["attempt"] for a in known.as_py() or ()})
                    for text, known in zip(batch.column(1), batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in rows], pa.string()),
                 pa.array([r[1] for r in rows], pa.int64())], names=["doc_id", "text", "n_replaced"])

    return texts.join(small_side(by_document), F.col("doc_id") == F.col("_doc"), "left").select(
        "doc_id", "text", "attempts").mapInArrow(run, "doc_id long, text string, n_replaced long")


def pseudonymous_documents(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Every document with its personal data replaced."""
    return pseudonymized(documents(spark, folder), key)
