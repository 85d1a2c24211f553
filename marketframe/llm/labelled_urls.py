"""URLs labelled by hand, from which the URL classifier learns what to block.

Names of hosts and paths are labelled, not whole URLs. Each name is put together with the same
endings, subdomains and harmless paths, so that none of these speaks for or against a URL by
itself. All names are invented; add those that a corpus calls for.
"""

from __future__ import annotations

#: Gambling, medicines, adult pages, advertising and tracking, spam, fraud, pirated files.
BLOCKED_HOSTS = """
casino-royal grandcasino casino24 luckycasino mega-casino vegas-slots slots-online jackpot-city
poker-stars-club pokerbonus roulette-king bingo-bonus betting-tips sportsbet bet-now best-bets
livebets win-big-money win-cash instant-win lotto-winner freespins
cheap-meds cheap-viagra buy-cialis pills-online diet-pills bluepills rx-pharmacy no-prescription-drugs
onlinepharma24 weight-loss-miracle buy-steroids cheap-tramadol
adult-videos adultdating adult-cams sexcams hot-sex xxx-tube xxxmovies free-porn pornhost porn-x
nude-girls escort-girls milf-chat hotcams
ads-server adserver adsnetwork ad-clicks banner-ads popup-ads popads click-track clicktracker
tracking-pixel trackstats track-user adtrack affiliate-links
spam-links spamhost mailspam link-farm linkfarm content-farm seo-backlinks buy-backlinks
cheap-followers buy-likes traffic-bot
free-iphone free-gift-cards free-prizes claim-prize get-rich-quick easy-money-online fast-cash-loans
payday-loans crypto-doubler bitcoin-profit cheap-replica replica-watches cheap-handbags
account-verify-login secure-login-update bank-verify virus-alert free-antivirus-scan malware-download
warez-download cracked-software keygen-crack free-serials torrent-movies watch-free-movies
"""

ALLOWED_HOSTS = """
city-library university-press open-archive riverside-school national-museum daily-courier
evening-post morningherald regional-news weather-today science-journal history-notes gardenwork
home-cooking bread-recipes mountain-hikes bike-repair bird-watchers chess-club choir-friends
townhall parliament-records courtreports health-advice hospital-north children-clinic family-doctor
public-transport railway-times airport-info farmers-market fishing-village art-gallery theatre-guild
orchestra film-review book-club poetry-corner language-school translators teachers-forum math-lessons
physics-lab chemistry-notes biology-today astronomy-group geology-maps ocean-research climate-data
software-docs python-notes linux-help database-guide code-journal web-standards hardware-review
electronics-shop furniture-maker wood-craft knitting-circle sewing-room photo-diary travel-letters
hotel-seaview restaurant-guide coffee-roasters tea-house wine-growers cheese-dairy local-bakery
insurance-advice savings-bank tax-office accounting-help law-review job-board labour-union
football-club tennis-league swimming-team running-notes yoga-studio dance-academy scouts-group
church-parish charity-fund volunteers animal-shelter horse-riding dog-training cat-friends
architects building-codes energy-report solar-panels water-works forest-service fire-brigade
free-software free-press freetime best-practice cheap-eats better-health alphabet bethany
advent-calendar adventure-park adviser madrid-guide roads-authority track-and-field winter-sports
window-maker windmill essex-county middlesex adult-education farm-school farmhouse linked-data
brandt lindgren
kowalski martinez dubois schneider hoffmann rossi nakamura petersen oconnor vandenberg
tribune gazette chronicle observer monitor encyclopedia dictionary almanac atlas compass
"""

#: Paths to block on hosts that are fine otherwise.
BLOCKED_PATHS = """
/casino/bonus /online-casino.html /poker/free-spins /bets/today /betting-tips /slots/play
/buy-viagra /cheap-pills-online /pharmacy/no-prescription /diet-pills.html
/porn/videos /xxx/free /adult/cams /sex-chat /nude-pics
/ads/banner /adserver/popup /track/click /tracking/pixel.gif /affiliate/redirect
/spam/links /buy-backlinks /free-gift-card /claim-your-prize /get-rich-quick /payday-loans
/verify-account/login.php /virus-alert /warez/download /keygen-crack /torrent/free-movies
"""

_ENDINGS = ("com", "net", "org")
_SUBDOMAINS = ("", "www.", "m.", "blog.")
_PATHS = (
    "", "/", "/en/1204", "/de/873", "/fr/5519.html", "/es/46/", "/index.html", "/about", "/2024/05/notes",
    "/articles/311", "/en/7/contact",
)


def labelled_urls() -> list[tuple[str, str, bool]]:
    """Rows of host, path and whether to block."""

    def hosts(name: str, i: int) -> list[str]:
        starts = [_SUBDOMAINS[(i + j) % len(_SUBDOMAINS)] for j in range(len(_ENDINGS))]
        return [f"{start}{name}.{ending}" for start, ending in zip(starts, _ENDINGS)]

    rows = []
    for names, blocked in ((BLOCKED_HOSTS, True), (ALLOWED_HOSTS, False)):
        for i, name in enumerate(names.split()):
            for j, host in enumerate(hosts(name, i)):
                rows.append((host, _PATHS[(3 * i + j) % len(_PATHS)], blocked))
    for i, (name, path) in enumerate(zip(ALLOWED_HOSTS.split(), BLOCKED_PATHS.split())):
        rows += [(host, path, True) for host in hosts(name, i)]
    return rows
