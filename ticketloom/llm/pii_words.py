"""Lexicons for PII detection. They provide weighted features for the CRF and never exclude a segment outright."""

# Titles and phrases that introduce a person's name.
NAME_CUES = (
    "Mr",
    "Mrs",
    "Ms",
    "Miss",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Monsieur",
    "Madame",
    "Mme",
    "Señor",
    "Señora",
    "Sra",
    "Dear",
    "Regards",
    "regards",
    "Sincerely",
    "Name",
    "name is",
    "m'appelle",
    "heiße",
    "me llamo",
)

# Common English, French, German and Spanish given names, excluding those that are also ordinary words.
GIVEN_NAMES = tuple(
    "Alain Alejandro Alexander Alice Amanda Amy Ana Andrea Andreas Andrew Angela Anna Anne Anthony Antoine Antonio "
    "Barbara Benjamin Brian Camille Carlos Carmen Catherine Charles Charlotte Christine Christopher Claire Claudia "
    "Cristina Daniel David Deborah Diego Edward Elena Elizabeth Emily Emma Eric Fernando Francisco François Gabriel "
    "George Hannah Hans Helen Isabel Isabelle Jacques James Jane Jason Javier Jean Jennifer Jessica John Jonathan "
    "Jorge Joseph José Juan Julia Julie Jürgen Karen Karl Katharina Kevin Klaus Laura Linda Lisa Louis Lucas Lucía "
    "Luis Lukas Manuel Margaret Maria Marie Marta Martin Mary María Matthew Michael Michel Michelle Miguel Monika "
    "Nancy Nathalie Nicolas Nicole Oliver Olivia Pablo Patricia Patrick Paul Pedro Peter Petra Philippe Pierre Rachel "
    "Rafael Rebecca Richard Robert Sabine Samuel Sandra Sarah Sophie Stefan Stephanie Stephen Steven Susan Susanne "
    "Sylvie Thomas Timothy Ursula William Wolfgang".split()
)
# Suffixes of street names, and of other places that may be named after a person.
STREET_SUFFIXES = ("Street", "Avenue", "Road", "Lane", "Drive", "Boulevard")
PLACE_SUFFIXES = (
    *STREET_SUFFIXES,
    "Airport",
    "College",
    "Hospital",
    "Island",
    "University",
)
# Keywords that typically precede a secret.
SECRET_KEYWORDS = tuple(
    "password passwd pwd passphrase secret token key apikey passwort passe contraseña".split()
)
# Particles that link the parts of a person's name.
NAME_PARTICLES = (
    "al",
    "bin",
    "da",
    "de",
    "del",
    "di",
    "dos",
    "el",
    "ibn",
    "van",
    "von",
)
# Words that are capitalised because they start a sentence or appear in a heading or a non-person name.
COMMON_WORDS = tuple(
    "About After All Also And Any Are As Ask At Be Because Before Both But By Call Contact Did Does Each Every For "
    "From Has Have Hello Her Here Hi His How However If In Into Is It Its Later Meet No Not Now Of On Or Our Please "
    "See Send She Since Some Tell Thank Thanks That The Their Then There These They This Those To Today Tomorrow Was "
    "We Were What When Where Which While Who Why With Write Yes Yesterday You Your "
    "Aber Als Auch Auf Aus Bei Dem Den Der Des Die Ein Eine Er Es Für Ich Im Ist Mit Nach Nicht Sich Sie Und Wir Zu "
    "Au Aux Avec Ce Cette Dans Du Elle En Est Et Il Je La Les Mais Ne Nous Par Pas Pour Que Qui Sur Un Une Vous "
    "Como Con Esta Este Las Los Para Pero Por Se Una "
    "Central East Great Lake Mount New North Saint San South United West "
    "Agreement Association Bank Center Centre Chapter City Commons Company Conditions Copyright Corporation Council "
    "Data Department Foundation General Group Inc Institute International Kingdom Licence License Ltd Management "
    "National Office Policy Privacy Project Public Report Republic Reserved Rights River Rules School Service "
    "Services Software States Support System Team Terms Version "
    "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
)
