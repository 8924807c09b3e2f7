"""Line-first cleaning: bad lines go first, then documents that lost too much.

All rules are built-in Spark expressions over the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed and carriage return part words.
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# Marks that part the entries of menus and link lists.
SEPARATORS = "|»›·•"
# Phrases of consent notices, page furniture and licence notes, in lower case.
BOILERPLATE = (
    "accept cookies", "cookie policy", "uses cookies", "privacy policy", "terms of use", "terms of service",
    "terms and conditions", "enable javascript", "javascript is disabled", "all rights reserved", "licensed under",
    "click here", "sign up for our newsletter", "subscribe to our newsletter", "share on facebook", "lorem ipsum",
    "alle rechte vorbehalten", "tous droits réservés", "todos los derechos reservados",
)
# Entries of site menus, as they are written there.
MENU_WORDS = (
    "Home", "News", "Sport", "Sports", "Weather", "Business", "Politics", "Culture", "Travel", "Video", "Shop", "Products",
    "Services", "Events", "Blog", "Jobs", "Careers", "About", "Contact", "Help", "Support", "Search", "Login", "Register",
    "Sitemap", "Startseite", "Nachrichten", "Wetter", "Kontakt", "Hilfe", "Suche", "Anmelden", "Impressum", "Accueil",
    "Actualités", "Météo", "Aide", "Recherche", "Connexion", "Inicio", "Noticias", "Deportes", "Contacto", "Ayuda", "Buscar",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the text that a document may lose."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost: float = 0.5
    # Per word of a line:
    max_symbols: float = 0.2
    max_marks: float = 0.5
    max_separators: float = 0.2
    max_stutter: float = 0.25
    # A sentence of up to 14 words around one phrase is boilerplate.
    max_phrases: float = 0.07
    # Half of the words, in a line of four or more without an end mark.
    max_menu_words: float = 0.49
    min_menu_words: int = 4
    # A line of a menu written one entry a line.
    max_entry_words: int = 3
    max_entry_chars: int = 40


def _occurrences(text: Column, marks: str | list[str]) -> Column:
    """How often any of ``marks``, all of one length, occurs."""
    rest = text
    for mark in marks:
        rest = F.replace(rest, F.lit(mark), F.lit(""))
    return (F.length(text) - F.length(rest)) / F.lit(len(marks[0]))


def _joined(left: str, right: str, by: int) -> Column:
    """Hashes of longer runs: each of ``left`` with the one of ``right`` that lies ``by`` words on."""
    later = F.slice(right, by + 1, F.size(right))
    return F.zip_with(left, later, lambda a, b: F.shiftleft(a, by).bitwiseXOR(b))


def _repeated_places(hashes: Column) -> Column:
    """Where the runs that occur twice or more start, in order; NULL if there are none."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), placed)


def _covered_words(sorted_runs: Column) -> Column:
    """Sorted starts of the runs whose neighbour in hash order is equal."""

    def start(run: Column, i: Column) -> Column:
        equal = (F.get(sorted_runs, i - 1)["hash"] == run["hash"]) | (F.get(sorted_runs, i + 1)["hash"] == run["hash"])
        return F.when(equal, run["at"])

    return F.sort_array(F.filter(F.transform(sorted_runs, start), lambda at: at.isNotNull()))


def measure_text(df: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the whole text.

    A word is a run of characters other than white space in ASCII; lengths
    count code points.  ``n_dup_lines`` counts lines with a word that equal an
    earlier line, ``n_repeat_words`` the words inside 5-word windows that
    occur twice or more.  NULL counts as an empty text.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.trim(whole, F.lit(SPACES))
    words = F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(F.trim(line, F.lit(SPACES))) > 0)
    gap = F.transform(F.col("_starts"), lambda at, i: F.least(F.lit(5), F.coalesce(F.get("_starts", i + 1) - at, F.lit(5))))
    return (
        df.withColumns({"_words": words, "_lines": lines})
        .withColumn("_one", F.transform("_words", lambda word: F.xxhash64(word)))
        .withColumn("_two", _joined("_one", "_one", 1))
        .withColumn("_four", _joined("_two", "_two", 2))
        # Below six words no run of five can repeat.
        .withColumn("_hashes", F.when(F.size("_one") > 5, F.slice(_joined("_four", "_one", 4), F.lit(1), F.size("_one") - 4)))
        .withColumn("_runs", _repeated_places(F.col("_hashes")))
        .withColumn("_starts", _covered_words(F.col("_runs")))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": _occurrences(whole, SYMBOLS).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(F.aggregate(gap, F.lit(0), lambda n, x: n + x), F.lit(0)).cast("long"),
        })
        .drop("_words", "_lines", "_one", "_two", "_four", "_hashes", "_runs", "_starts")
    )


def failed_rule(line: Column, rules: LineRules, phrases: bool = True) -> Column:
    """The first rule that a line breaks; NULL for a good line.

    Without ``phrases``, boilerplate phrases are not looked for.
    """
    words = _occurrences(line, " ") + 1

    def often(count: Column, most: float) -> Column:
        return count > words * F.lit(most)

    stutter = F.regexp_count(line, F.lit(r"\b(\w++) \1\b"))
    return (
        # Marks that end no sentence, or pile up word after word.
        F.when(
            often(_occurrences(line, "#*$%&<>"), rules.max_symbols)
            | often(F.regexp_count(line, F.lit(r"[!?]+(?=\s|$)")), rules.max_marks),
            F.lit("punctuation"),
        )
        .when(
            often(_occurrences(line, [f" {mark}" for mark in SEPARATORS]), rules.max_separators)
            | (
                ~_ends_with(line, ".!?…")
                & (words >= rules.min_menu_words)
                & often(F.regexp_count(line, F.lit(rf"\b(?:{'|'.join(MENU_WORDS)})\b")), rules.max_menu_words)
            ),
            F.lit("navigation"),
        )
        .when((often(_phrases(F.lower(line)), rules.max_phrases) if phrases else F.lit(False)) | often(stutter, rules.max_stutter), F.lit("boilerplate"))
    )


def _ends_with(line: Column, marks: str) -> Column:
    return F.right(F.rtrim(line), F.lit(1)).isin(*marks)


def menu_entry(line: Column, rules: LineRules) -> Column:
    """Whether a line could be one entry of a menu: a few words with a capital first and no mark last."""
    return (
        (F.length(line) <= rules.max_entry_chars)
        & (_occurrences(F.trim(line), " ") < rules.max_entry_words)
        & line.rlike(r"^\s*\p{Lu}")
        & ~_ends_with(line, ".!?…,;:-")
    )


def _in_menu(entries: Column, i: Column) -> Column:
    """Whether place ``i`` lies in a run of three or more entries."""
    before, after = F.get(entries, i - 1), F.get(entries, i + 1)
    run = (before & after) | (before & F.get(entries, i - 2)) | (after & F.get(entries, i + 2))
    return F.get(entries, i) & F.coalesce(run, F.lit(False))


def _phrase(text: Column) -> Column:
    """Whether the text, in lower case, holds a boilerplate phrase."""
    found = F.lit(False)
    for phrase in BOILERPLATE:
        found = found | F.contains(text, F.lit(phrase))
    return found


def _phrases(text: Column) -> Column:
    """How many boilerplate phrases the text, in lower case, holds."""
    found = F.lit(0)
    for phrase in BOILERPLATE:
        found = found + _occurrences(text, [phrase])
    return found


def clean_lines(df: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Measure every document, drop its failing lines and judge what is left.

    Adds the columns of `measure_text`, ``base_failed`` (too few words or too
    much repetition), ``clean_text`` (the lines that pass, NULL for a NULL
    text), ``lost`` (share of the text's characters in failing lines) and ``kept``.  A text without words fails.  Columns of ``df``
    called like the new ones are replaced.

    Besides the lines that fail by themselves, three or more menu entries on
    lines in a row are navigation.  Scripts without capitals have no such runs.
    """
    measured = measure_text(df, text)

    def passing(phrases: bool) -> Column:
        return F.filter("_parts", lambda line, i: ~_in_menu(F.col("_entries"), i) & failed_rule(line, rules, phrases).isNull())

    # Few documents hold a boilerplate phrase; only their lines are searched for it.
    good = F.when(_phrase(F.col("_said")), passing(True)).otherwise(passing(False))
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    return (
        measured.withColumns({"_said": F.lower(text), "_parts": F.split(F.col(text), "\n")})
        .withColumn("_entries", F.transform("_parts", lambda line: menu_entry(line, rules)))
        .withColumns({"base_failed": base_failed, "clean_text": F.array_join(good, "\n")})
        .withColumn("lost", F.coalesce(1 - F.length("clean_text") / F.nullif(F.length(text), F.lit(0)), F.lit(0.0)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= rules.max_lost))
        .drop("_said", "_parts", "_entries")
    )
