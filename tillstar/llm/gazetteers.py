"""Word lists shared by multiple operators."""

# Frequent given names that are rarely ordinary words.
GIVEN_NAMES = """
    aaron adam ahmed alice amanda amy andrea andrew angela anna anthony antonio barbara benjamin
    betty bob brian carlos carmen carol charles christopher claire daniel david deborah donald
    edward elena elizabeth emily emma eric fatima george hans helen jacob james jane jason javier
    jennifer jessica john jonathan jose joseph joshua juan julia karen kenneth kevin laura linda
    lisa luis margaret maria marie mary matthew melissa michael michelle mohammed nancy nicholas
    nicole olivia patricia paul peter pierre priya rachel rebecca richard robert ryan samuel sandra
    sarah sophie stephanie steven susan thomas timothy tom william
""".split()
