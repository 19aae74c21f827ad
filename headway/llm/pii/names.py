"""Reference data for personal names and alphabets."""

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "LATIN",
        "female",
    ): """
        aisha alice amanda ana anna barbara camille carmen charlotte claire elena elizabeth emily
        emma fatima hannah helen isabel jane jennifer jessica julia karen laura linda lisa lucia
        margaret maria marie mary olivia patricia priya sarah sofia sophie susan ursula zoe
    """.split(),
    (
        "LATIN",
        "male",
    ): """
        ahmed andrew antonio bob carlos charles daniel david diego edward george hans henry jacques
        james javier john jose joseph juan kevin klaus louis luis matthew michael miguel mohammed
        omar paul peter pierre raj richard robert stefan steven thomas william wolfgang
    """.split(),
    (
        "CYRILLIC",
        "female",
    ): """
        анастасия анна дарья екатерина елена ирина мария наталья ольга светлана татьяна юлия
    """.split(),
    (
        "CYRILLIC",
        "male",
    ): """
        александр алексей андрей владимир дмитрий иван игорь максим михаил николай павел сергей
    """.split(),
    (
        "GREEK",
        "female",
    ): "άννα βασιλική γεωργία δήμητρα ειρήνη ελένη κατερίνα μαρία".split(),
    (
        "GREEK",
        "male",
    ): "ανδρέας βασίλης γιάννης γιώργος δημήτρης κώστας νίκος χρήστος".split(),
}
GROUP_OF_NAME = {name: group for group, names in GIVEN_NAMES.items() for name in names}

# Honorifics. Any capitalised word that follows one is treated as a name.
TITLES = "Dr Frau Herr Miss Mlle Mme Mr Mrs Ms Prof Sr Sra Srta".split()

# Family name suffixes that indicate gender and are therefore preserved in surrogates.
GENDERED_ENDINGS = """
    ова ева ина ская ов ев ин ский ova eva ska ov ev ski ος ης ας ου
""".split()

# Vowels and consonants used to generate surrogates, by script.
ALPHABETS = {
    "LATIN": ("aeiou", "bcdfghjklmnprstvwz"),
    "CYRILLIC": ("аеиоуя", "бвгдзклмнпрстфхш"),
    "GREEK": ("αεηιουω", "βγδζθκλμνπρτφχ"),
}
