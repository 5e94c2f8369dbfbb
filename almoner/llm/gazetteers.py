"""Word lists for distinguishing PII from false positives. All matching is case-insensitive."""

# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = """
    alice ana andreas anna anne antonio barbara bob camille carlos carmen charles claire daniel david elena elizabeth
    emily emma francisco françois hans isabel isabelle james jane javier jean jennifer john josé joseph juan julia
    julie karl klaus laura linda louis lucía luis manuel maria maría marie mark mary michael michel monika nathalie
    nicolas olivia patricia paul pedro peter petra philippe pierre richard robert sabine sarah sophie stefan susan
    thomas ursula william wolfgang
""".split()
SURNAMES = """
    anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía gómez gonzález
    hernández hoffmann jackson johnson jones laurent lee lefebvre leroy lópez martin martínez meyer miller moore moreau
    müller nguyen pérez petit rodríguez sánchez schmidt schneider schulz smith taylor thompson wagner weber williams
    wilson
""".split()

# Words that mark a capitalised phrase as a non-person entity, and role-based mailbox names.
IMPERSONAL_WORDS = """
    admin association bank company corporation foundation general gmbh inc info institute license ltd national new
    noreply postmaster public sales software support the united university version webmaster
""".split()

MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud orange outlook proton protonmail web yahoo".split()
)

# Card number prefixes for American Express, Visa, Mastercard and Discover.
CARD_PREFIXES = "34 37 4 51 52 53 54 55 6011 65".split()

DIALLING_CODES = "1 7 31 32 33 34 39 41 43 44 49 52 54 55 61 81 86 91".split()

STREET_TYPES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Road Rd Street St Way".split()
)

HONORIFICS = (
    "dr frau herr madame miss mme monsieur mr mrs ms prof señor señora sr sra".split()
)
